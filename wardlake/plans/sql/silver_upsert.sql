SELECT appointment_id, doctor_id, department, status, bill_amount, rating, event_date, age_group,
    ingest_seq,
    CASE WHEN delivery = 'main' THEN 'unchanged'
         WHEN appointment_id IN (SELECT appointment_id FROM visits) THEN 'updated'
         ELSE 'inserted' END AS change_type
FROM merged_visits
