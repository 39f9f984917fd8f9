SELECT department, event_date, count(*) AS total_records,
    round(sum(exact_amount), 2)::DOUBLE AS total_revenue,
    ${ratio: sum(exact_amount); count(*)} AS avg_amount
FROM completed GROUP BY department, event_date
