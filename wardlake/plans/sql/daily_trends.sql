SELECT event_date, daily_records, revenue::DOUBLE AS daily_revenue,
    (sum(revenue) OVER by_day)::DOUBLE AS running_total, lag(revenue::DOUBLE) OVER by_day AS prev,
    ${trend: daily_revenue; prev} AS trend
FROM (
    SELECT event_date, count(*) AS daily_records, round(sum(exact_amount), 2) AS revenue
    FROM completed GROUP BY event_date)
WINDOW by_day AS (ORDER BY event_date NULLS FIRST)
