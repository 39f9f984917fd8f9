WITH reports AS (
    SELECT DISTINCT ingest_seq, ${title: department} AS department, wait_time_mins,
        time_bucket(INTERVAL 6 HOURS, visit_date) AS latest_start
    FROM typed WHERE delivery = 'main' AND visit_date IS NOT NULL AND wait_time_mins >= 0
)
SELECT latest_start - to_hours(hours_back) AS period_start, department, count(*) AS reports,
    avg(wait_time_mins) AS avg_wait, max(wait_time_mins) AS max_wait
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM reports) GROUP BY ALL
