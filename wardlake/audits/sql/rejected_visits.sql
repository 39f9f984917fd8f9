SELECT source_table, ingest_seq, appointment_id, doctor_id, bill_amount,
    concat_ws(',',
        if(appointment_id IS NULL, 'missing_appointment_id', NULL),
        if(doctor_id IS NULL, 'missing_doctor_id', NULL),
        CASE WHEN bill_amount IS NULL THEN 'missing_amount'
             WHEN ${number: bill_amount} IS NULL THEN 'unreadable_amount'
             WHEN ${number: bill_amount} <= 0 THEN 'non_positive_amount' END) AS reasons,
    count(*) AS copies
FROM messages WHERE reasons <> '' GROUP BY ALL
