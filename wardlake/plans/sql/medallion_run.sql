-- The run id and the seconds taken are left out, since they differ from run to run.
WITH gates AS (
    SELECT landed, landed AND (
        SELECT count(*) > 0
            AND count(*) FILTER (status NOT IN ('completed', 'cancelled', 'no_show')) = 0
        FROM visits) AS cleaned
    FROM (SELECT count(*) > 0 AND count(*) = count(appointment_id) AS landed FROM raw_appointments)
), layers AS (
    SELECT *, if(landed, (SELECT count(*) FROM raw_appointments), 0) AS bronze,
        if(cleaned, (SELECT count(*) FROM visits), 0) AS silver,
        if(cleaned, (SELECT count(*) FROM (SELECT DISTINCT event_date FROM completed)), 0) AS gold
    FROM gates
)
SELECT bronze, silver, gold, bronze - silver AS dropped,
    if(cleaned, 'success', 'failed') AS status,
    if(cleaned, 'None', 'Quality FAILED: ' || if(landed, 'silver!', 'bronze!')) AS error
FROM layers
