WITH sound AS (
    SELECT delivery FROM delivered_visits GROUP BY delivery
    HAVING count(*) FILTER (status NOT IN ('completed', 'cancelled', 'no_show')) = 0
    EXCEPT SELECT delivery FROM messages WHERE appointment_id IS NULL
    UNION SELECT 'main'
), remaining AS (
    FROM versions WHERE delivery IN (FROM sound)
    QUALIFY row_number() OVER (
        PARTITION BY appointment_id
        ORDER BY received_at DESC, ingest_seq DESC, delivery <> 'main') = 1
)
SELECT appointment_id, old.delivery[7:] AS batch_id, old.ingest_seq AS withdrawn_seq,
    if(new.ingest_seq IS NULL, 'removed', 'restored') AS action,
    new.ingest_seq, new.doctor_id, new.status, new.bill_amount, new.event_date
FROM merged_visits AS old LEFT JOIN remaining AS new USING (appointment_id)
WHERE old.delivery NOT IN (FROM sound)
