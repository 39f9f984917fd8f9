SELECT *, violations = 0 AS passed, max(violations) OVER () = 0 AS gate_passed
FROM (
    SELECT unnest(['not_empty', 'no_nulls']) AS rule_name,
        unnest([NULL, 'appointment_id']) AS column_name, count(*) AS rows_checked,
        unnest([(count(*) = 0)::BIGINT, count(*) - count(appointment_id)]) AS violations
    FROM raw_appointments)
