WITH states AS (
    SELECT DISTINCT appointment_id, received_at, ingest_seq,
        struct_pack(doctor_id, status, bill_amount, visit_date) AS state
    FROM versions WHERE delivery = 'main'
), openings AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY appointment_id ORDER BY received_at, ingest_seq)
)
SELECT appointment_id, (row_number() OVER history)::INT AS version_no, state.*,
    received_at AS valid_from, lead(received_at) OVER history AS valid_to,
    valid_to IS NULL AS is_current
FROM openings WINDOW history AS (PARTITION BY appointment_id ORDER BY received_at, ingest_seq)
