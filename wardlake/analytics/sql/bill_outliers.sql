WITH medians AS (
    SELECT department,
        (amounts[(len(amounts) + 1) // 2] + amounts[len(amounts) // 2 + 1]) * 0.5 AS middle
    FROM (SELECT department, list_sort(list(exact_amount)) AS amounts FROM completed GROUP BY ALL)
)
SELECT appointment_id, doctor_id, completed.department, bill_amount,
    middle::DOUBLE AS median_amount, bill_amount / middle::DOUBLE AS times_median
FROM completed JOIN medians ON medians.department IS NOT DISTINCT FROM completed.department
WHERE exact_amount > 4 * middle
