-- The blank row keeps the measures of a report without rows.
WITH blank AS (SELECT NULL::INT AS stored), cells AS (
    SELECT 'total_patients' AS report, measure, amount, stored
    FROM (SELECT *, 1 AS stored FROM @{total_patients} UNION ALL BY NAME FROM blank)
    UNPIVOT INCLUDE NULLS (amount FOR measure IN (
        registered, visited, admitted, served, visited_and_admitted, never_served, unregistered))
    UNION ALL
    SELECT 'admissions_by_department' AS report, measure, amount, stored
    FROM (SELECT *, 1 AS stored FROM @{admissions_by_department} UNION ALL BY NAME FROM blank)
    UNPIVOT INCLUDE NULLS (amount FOR measure IN (
        admissions, patients, open_stays, percent_of_all))
    UNION ALL
    SELECT 'billing_rollup' AS report, measure, amount, stored
    FROM (SELECT *, 1 AS stored FROM @{billing_rollup} UNION ALL BY NAME FROM blank)
    UNPIVOT INCLUDE NULLS (amount FOR measure IN (
        bill_lines, billed, refunded, paid))
    UNION ALL
    SELECT 'doctor_performance' AS report, measure, amount, stored
    FROM (SELECT *, 1 AS stored FROM @{doctor_performance} UNION ALL BY NAME FROM blank)
    UNPIVOT INCLUDE NULLS (amount FOR measure IN (
        completed_visits, no_shows, revenue, avg_rating, admissions, department_rank))
    UNION ALL
    SELECT 'treatment_trends' AS report, measure, amount, stored
    FROM (SELECT *, 1 AS stored FROM @{treatment_trends} UNION ALL BY NAME FROM blank)
    UNPIVOT INCLUDE NULLS (amount FOR measure IN (
        treatments, revenue, running_total, prev))
)
SELECT report, measure, count(stored) AS report_rows, count(amount) AS filled_rows,
    coalesce(sum(amount::VARCHAR::DECIMAL(31, 10)), 0)::DOUBLE AS total
FROM cells GROUP BY report, measure
