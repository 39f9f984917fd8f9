WITH clean_batches AS (
    SELECT delivery FROM delivered_visits GROUP BY delivery
    HAVING count(*) FILTER (status NOT IN ('completed', 'cancelled', 'no_show')) = 0
), verdicts AS (
    SELECT batch_id, delivery, count(*) AS batch_rows,
        CASE WHEN count(appointment_id) < count(*) THEN 'failed_bronze'
             WHEN delivery IN (FROM clean_batches) THEN 'published'
             ELSE 'failed_silver' END AS verdict
    FROM messages WHERE delivery <> 'main' GROUP BY batch_id, delivery
), published AS (
    SELECT delivery, appointment_id, (received_at, ingest_seq) AS version FROM delivered_visits
    WHERE delivery NOT IN (SELECT delivery FROM verdicts WHERE verdict <> 'published')
), effects AS (
    SELECT new.delivery, count(old.delivery) = 0 AS inserts, new.version > max(old.version) AS updates
    FROM published AS new LEFT JOIN published AS old ON old.appointment_id = new.appointment_id
        AND (old.delivery = 'main' OR old.delivery < new.delivery)
    GROUP BY new.delivery, new.appointment_id, new.version
)
SELECT batch_id, batch_rows, verdict,
    count(*) FILTER (inserts) AS inserted_rows, count(*) FILTER (updates) AS updated_rows,
    ((SELECT count(*) FROM visits) + sum(inserted_rows) OVER (ORDER BY batch_id))::BIGINT
        AS silver_rows
FROM verdicts LEFT JOIN effects USING (delivery) GROUP BY batch_id, batch_rows, verdict
