SELECT *, violations = 0 AS passed, max(violations) OVER () = 0 AS gate_passed
FROM (
    SELECT
        unnest(['not_empty', 'no_nulls', 'positive', 'no_duplicates', 'valid_values']) AS rule_name,
        unnest([NULL, 'appointment_id', 'bill_amount', 'appointment_id', 'status']) AS column_name,
        count(*) AS rows_checked,
        unnest([
            (count(*) = 0)::BIGINT,
            count(*) - count(appointment_id),
            count(*) FILTER (bill_amount <= 0),
            count(*) - count(DISTINCT appointment_id),
            count(*) FILTER (status NOT IN ('completed', 'cancelled', 'no_show'))]) AS violations
    FROM visits)
