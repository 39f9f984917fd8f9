-- The batch id is left out, since it depends on how the messages were delivered.
SELECT DISTINCT ingest_seq, appointment_id, doctor_id, status, bill_amount, visit_date, received_at,
    'hospital_app' AS _source, 'bronze' AS _layer
FROM raw_appointments
