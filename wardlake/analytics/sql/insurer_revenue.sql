SELECT ${title: patients.insurer} AS insurer, ${month: visit_date} AS visit_month,
    count(*) AS visits, count(DISTINCT completed.patient_id) AS patients,
    sum(exact_amount)::DOUBLE AS revenue
FROM completed ASOF LEFT JOIN patients
    ON patients.patient_id = completed.patient_id AND visit_date >= updated_at
WHERE visit_date IS NOT NULL GROUP BY 1, 2
