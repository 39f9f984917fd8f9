SELECT department, count(*) AS total_records,
    round(sum(exact_amount), 0)::DOUBLE AS total_revenue,
    ${ratio: sum(exact_amount); count(*)} AS avg_amount
FROM completed GROUP BY department
