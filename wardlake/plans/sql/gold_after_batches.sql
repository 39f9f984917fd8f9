WITH failed AS (
    SELECT delivery FROM messages WHERE appointment_id IS NULL
    UNION SELECT delivery FROM delivered_visits
    WHERE status NOT IN ('completed', 'cancelled', 'no_show')
), published AS (
    SELECT * FROM versions WHERE delivery = 'main' OR delivery NOT IN (FROM failed)
    QUALIFY row_number() OVER (
        PARTITION BY appointment_id ORDER BY received_at DESC, ingest_seq DESC, delivery <> 'main') = 1
)
SELECT *, (rank() OVER (ORDER BY total_revenue DESC))::INT AS rank, ${tier: rank} AS tier
FROM (
    SELECT doctor_id, count(*) AS total_records,
        round(sum(exact_amount), 2)::DOUBLE AS total_revenue,
        ${ratio: sum(exact_amount); count(*)} AS avg_amount,
        ${ratio: sum(exact_rating); count(*)} AS avg_rating
    FROM published WHERE status = 'completed' GROUP BY doctor_id)
