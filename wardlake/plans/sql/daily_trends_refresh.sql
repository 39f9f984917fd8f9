WITH earlier AS (
    SELECT event_date, count(*) AS records, round(sum(exact_amount), 2) AS revenue
    FROM completed GROUP BY event_date
), rebuilt AS (
    SELECT event_date, count(*) AS records, round(sum(exact_amount), 2) AS revenue
    FROM merged_visits WHERE status = 'completed' GROUP BY event_date
), marked AS (
    SELECT *, false AS restated FROM (FROM rebuilt INTERSECT FROM earlier)
    UNION ALL SELECT *, true FROM (FROM rebuilt EXCEPT FROM earlier)
)
SELECT event_date, records AS daily_records, revenue::DOUBLE AS daily_revenue,
    (sum(revenue) OVER by_day)::DOUBLE AS running_total, lag(revenue::DOUBLE) OVER by_day AS prev,
    ${trend: daily_revenue; prev} AS trend, restated
FROM marked WINDOW by_day AS (ORDER BY event_date NULLS FIRST)
