WITH cells AS (
    SELECT * FROM raw_appointments UNPIVOT INCLUDE NULLS (text FOR name IN (
        department, city, status, gender, age, bill_amount, rating, wait_time_mins, visit_date,
        notes))
)
SELECT column_name, count(name) - count(text) AS null_rows,
    count(*) FILTER (trim(text, ' ') = '') AS blank_rows, count(DISTINCT text) AS distinct_values,
    max(length(text))::INT AS max_length,
    count(text) - CASE
        WHEN column_name IN ('bill_amount', 'rating') THEN count(${number: text})
        WHEN column_name IN ('age', 'wait_time_mins') THEN count(${integer: text})
        WHEN column_name = 'visit_date' THEN count(${time: text}) END AS unreadable_rows
FROM unnest(['department', 'city', 'status', 'gender', 'age', 'bill_amount', 'rating',
    'wait_time_mins', 'visit_date', 'notes']) AS listed (column_name)
LEFT JOIN cells ON name = column_name GROUP BY column_name
