SELECT DISTINCT ON (appointment_id) * EXCLUDE (delivery) FROM filled WHERE delivery = 'main'
ORDER BY appointment_id, received_at DESC, ingest_seq DESC
