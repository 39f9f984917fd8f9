SELECT source_table, reason, count(*) AS rejected_rows
FROM (
    SELECT source_table, unnest([
        if(appointment_id IS NULL, 'missing_appointment_id', NULL),
        if(doctor_id IS NULL, 'missing_doctor_id', NULL),
        CASE WHEN bill_amount IS NULL THEN 'missing_amount'
             WHEN ${number: bill_amount} IS NULL THEN 'unreadable_amount'
             WHEN ${number: bill_amount} <= 0 THEN 'non_positive_amount' END]) AS reason
    FROM messages)
WHERE reason IS NOT NULL GROUP BY ALL
