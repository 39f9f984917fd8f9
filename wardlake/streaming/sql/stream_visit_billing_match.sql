SELECT ingest_seq, bill_id, done.appointment_id, visit_date, billed_at, amount::DOUBLE AS amount
FROM (
    SELECT DISTINCT ingest_seq, appointment_id, visit_date FROM typed
    WHERE delivery = 'main' AND appointment_id IS NOT NULL AND visit_date IS NOT NULL
        AND ${lower: status} = 'completed'
) AS done
LEFT JOIN bills ON bills.appointment_id = done.appointment_id
    AND billed_at BETWEEN visit_date AND visit_date + INTERVAL 7 DAYS
