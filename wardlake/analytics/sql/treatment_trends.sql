SELECT treatment_name, treatment_month, treatments, earned::DOUBLE AS revenue,
    (sum(earned) OVER by_month)::DOUBLE AS running_total, lag(earned::DOUBLE) OVER by_month AS prev,
    ${trend: revenue; prev} AS trend
FROM (
    SELECT treatment_name, ${month: performed_at} AS treatment_month, count(*) AS treatments,
        coalesce(sum(charge) FILTER (charge > 0), 0) AS earned
    FROM ordered_treatments WHERE status = 'completed' AND performed_at IS NOT NULL GROUP BY ALL)
WINDOW by_month AS (PARTITION BY treatment_name ORDER BY treatment_month)
