SELECT file_name,
    fields[1]::BIGINT AS appointment_id, fields[2]::BIGINT AS doctor_id,
    fields[3]::BIGINT AS patient_id, fields[4] AS department, fields[5] AS city,
    fields[6] AS status, fields[7] AS gender, fields[8] AS age, fields[9] AS bill_amount,
    fields[10] AS rating, fields[11] AS wait_time_mins, fields[12] AS visit_date,
    fields[13] AS notes, 'bronze' AS _layer
FROM export_records WHERE loaded
