SELECT *, (rank() OVER (ORDER BY total_revenue DESC))::INT AS rank, ${tier: rank} AS tier
FROM (
    SELECT doctor_id, count(*) AS total_records, sum(charge)::DOUBLE AS total_revenue,
        ${ratio: sum(charge); count(*)} AS avg_amount
    FROM ordered_treatments
    WHERE doctor_id IS NOT NULL AND charge > 0 AND status = 'completed' GROUP BY doctor_id)
