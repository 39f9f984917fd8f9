SELECT * EXCLUDE (received_at, ingest_seq), count(*) AS copies, min(received_at) AS first_received
FROM raw_appointments GROUP BY ALL
