WITH passages (received_at, layer) AS (
    SELECT received_at, 'bronze' FROM raw_appointments
    UNION ALL SELECT received_at, 'valid' FROM valid WHERE delivery = 'main'
    UNION ALL SELECT received_at, 'silver' FROM visits
    UNION ALL SELECT received_at, 'gold' FROM completed
)
SELECT ${month: received_at} AS load_month,
    count(*) FILTER (layer = 'bronze') AS bronze_rows,
    count(*) FILTER (layer = 'bronze') - count(*) FILTER (layer = 'valid') AS invalid_rows,
    count(*) FILTER (layer = 'valid') - count(*) FILTER (layer = 'silver') AS duplicate_rows,
    count(*) FILTER (layer = 'silver') AS silver_rows,
    count(*) FILTER (layer = 'gold') AS completed_rows
FROM passages GROUP BY load_month
