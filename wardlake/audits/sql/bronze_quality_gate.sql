WITH deliveries AS (SELECT 'main' AS delivery UNION SELECT delivery FROM messages)
SELECT *, violations = 0 AS passed, max(violations) OVER (PARTITION BY delivery) = 0 AS gate_passed
FROM (
    SELECT delivery, unnest(['not_empty', 'no_nulls']) AS rule_name,
        count(ingest_seq) AS rows_checked,
        unnest([(count(ingest_seq) = 0)::BIGINT, count(ingest_seq) - count(appointment_id)])
            AS violations
    FROM deliveries LEFT JOIN messages USING (delivery) GROUP BY delivery)
