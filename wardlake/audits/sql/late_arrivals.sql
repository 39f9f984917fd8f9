SELECT received_at::DATE AS load_date, count(*) AS messages,
    count(*) FILTER (lag IS NULL) AS undated, count(*) FILTER (lag <= 0) AS on_time,
    count(*) FILTER (lag BETWEEN 1 AND 7) AS within_week, count(*) FILTER (lag > 7) AS later,
    max(lag)::INT AS max_lag_days, count(DISTINCT visit_date::DATE) FILTER (lag > 0) AS days_touched
FROM (
    SELECT DISTINCT ingest_seq, received_at, visit_date, received_at::DATE - visit_date::DATE AS lag
    FROM typed WHERE delivery = 'main')
GROUP BY load_date
