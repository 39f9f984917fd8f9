WITH ranked AS (
    SELECT *, (rank() OVER (PARTITION BY visit_month ORDER BY revenue DESC))::INT AS revenue_rank,
        ${tier: revenue_rank} AS tier
    FROM (
        SELECT doctor_id, ${month: visit_date} AS visit_month,
            round(sum(exact_amount), 2)::DOUBLE AS revenue
        FROM completed WHERE visit_date IS NOT NULL GROUP BY ALL)
), graded AS (
    SELECT *, list_position(['Bronze', 'Silver', 'Gold'], tier) AS grade FROM ranked
)
SELECT now.* EXCLUDE (grade), earlier.revenue_rank AS prev_rank, earlier.tier AS prev_tier,
    if(earlier.tier IS NULL, 'New', ${trend: now.grade; earlier.grade}) AS movement
FROM graded AS now LEFT JOIN graded AS earlier
    ON earlier.doctor_id = now.doctor_id AND earlier.visit_month + INTERVAL 1 MONTH = now.visit_month
