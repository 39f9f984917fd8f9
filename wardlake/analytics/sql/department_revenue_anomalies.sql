WITH earned AS (
    SELECT department, event_date, round(sum(exact_amount), 2) AS amount
    FROM completed WHERE department IS NOT NULL AND event_date IS NOT NULL GROUP BY ALL
), weeks AS (
    SELECT *, unnest(range(0, 57, 7))::INT AS days_back
    FROM (
        SELECT department, unnest((SELECT list(DISTINCT event_date) FROM earned)) AS event_date
        FROM (SELECT DISTINCT department FROM earned))
), compared AS (
    SELECT weeks.department, weeks.event_date,
        max(coalesce(amount, 0)) FILTER (days_back = 0) AS today,
        list_sum(list_sort(list(coalesce(amount, 0)) FILTER (days_back > 0))[4:5]) * 0.5 AS usual
    FROM weeks LEFT JOIN earned
        ON earned.department = weeks.department AND earned.event_date = weeks.event_date - days_back
    GROUP BY ALL
)
SELECT department, event_date, today::DOUBLE AS revenue, usual::DOUBLE AS baseline,
    CASE WHEN usual = 0 THEN 'no_baseline' WHEN today > 2 * usual THEN 'high'
         WHEN today < 0.5 * usual THEN 'low' ELSE 'normal' END AS flag
FROM compared
