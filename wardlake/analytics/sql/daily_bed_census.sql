SELECT department, midnight::DATE AS census_date, count(*) AS occupied_beds,
    count(DISTINCT patient_id) AS patients
FROM (
    SELECT *,
        unnest(generate_series(admitted_at::DATE, DATE '2026-01-01', INTERVAL 1 DAY)) AS midnight
    FROM stays)
WHERE admitted_at <= midnight AND (discharged_at IS NULL OR discharged_at > midnight)
GROUP BY ALL
