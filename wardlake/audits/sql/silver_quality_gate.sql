WITH deliveries AS (SELECT 'main' AS delivery UNION SELECT delivery FROM messages)
SELECT *, violations = 0 AS passed, max(violations) OVER (PARTITION BY delivery) = 0 AS gate_passed
FROM (
    SELECT delivery,
        unnest(['not_empty', 'no_nulls', 'positive', 'no_duplicates', 'valid_values']) AS rule_name,
        count(ingest_seq) AS rows_checked,
        unnest([
            (count(ingest_seq) = 0)::BIGINT,
            count(ingest_seq) - count(appointment_id),
            count(*) FILTER (bill_amount <= 0),
            count(ingest_seq) - count(DISTINCT appointment_id),
            count(*) FILTER (status NOT IN ('completed', 'cancelled', 'no_show'))]) AS violations
    FROM deliveries LEFT JOIN delivered_visits USING (delivery) GROUP BY delivery)
