SELECT *, (rank() OVER (ORDER BY total_revenue DESC))::INT AS rank, ${tier: rank} AS tier
FROM (
    SELECT doctor_id, count(*) AS total_records,
        round(sum(exact_amount), 2)::DOUBLE AS total_revenue,
        ${ratio: sum(exact_amount); count(*)} AS avg_amount,
        ${ratio: sum(exact_rating); count(*)} AS avg_rating
    FROM completed GROUP BY doctor_id)
