SELECT appointment_id, due::DOUBLE AS visit_amount, bill_lines, total::DOUBLE AS billed,
    CASE WHEN due IS NULL THEN 'no_visit'
         WHEN status IS DISTINCT FROM 'completed' THEN 'not_completed'
         WHEN bill_lines = 0 THEN 'unbilled' WHEN total = due THEN 'matched'
         WHEN total > due THEN 'overbilled' ELSE 'underbilled' END AS outcome
FROM (
    SELECT appointment_id, status, round(exact_amount, 2) AS due, count(bill_id) AS bill_lines,
        coalesce(sum(amount), 0) AS total
    FROM visits FULL JOIN bills USING (appointment_id) GROUP BY ALL)
WHERE appointment_id IS NOT NULL AND (status = 'completed' OR bill_lines > 0)
