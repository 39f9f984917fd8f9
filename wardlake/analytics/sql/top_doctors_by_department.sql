SELECT *,
    (rank() OVER (PARTITION BY department, visit_month ORDER BY revenue DESC))::INT AS revenue_rank,
    revenue / nullif(sum(revenue) OVER (PARTITION BY department, visit_month), 0) AS revenue_share
FROM (
    SELECT department, ${month: visit_date} AS visit_month, doctor_id, count(*) AS visits,
        round(sum(exact_amount), 2)::DOUBLE AS revenue
    FROM completed WHERE visit_date IS NOT NULL GROUP BY ALL)
QUALIFY revenue_rank <= 3
