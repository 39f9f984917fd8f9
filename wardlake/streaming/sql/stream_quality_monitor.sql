SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS rows_seen,
    count(*) - count(appointment_id) AS null_ids, count(*) - count(doctor_id) AS null_doctors,
    count(*) - count(*) FILTER (bill_amount > 0) AS bad_amounts,
    count(*) FILTER (${lower: status} NOT IN ('completed', 'cancelled', 'no_show')) AS bad_statuses,
    null_ids > 0 OR bad_statuses > 0 AS alert
FROM typed WHERE delivery <> 'main' GROUP BY hour_start
