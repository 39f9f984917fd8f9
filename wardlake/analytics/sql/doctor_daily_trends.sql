SELECT doctor_id, event_date, daily_records, revenue::DOUBLE AS daily_revenue,
    (sum(revenue) OVER by_day)::DOUBLE AS running_total,
    (sum(revenue) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING))::DOUBLE AS revenue_7d,
    lag(revenue::DOUBLE) OVER by_day AS prev, ${trend: daily_revenue; prev} AS trend
FROM (
    SELECT doctor_id, event_date, count(*) AS daily_records, round(sum(exact_amount), 2) AS revenue
    FROM completed WHERE event_date IS NOT NULL GROUP BY ALL)
WINDOW by_day AS (PARTITION BY doctor_id ORDER BY event_date)
