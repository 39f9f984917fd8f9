WITH activity AS (
    SELECT patient_id, ${month: visit_date} AS active_month,
        min(${month: visit_date}) OVER (PARTITION BY patient_id) AS cohort_month
    FROM completed WHERE patient_id IS NOT NULL AND visit_date IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT patient_id) AS cohort_size FROM activity GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, active_month)::INT AS months_since,
    count(DISTINCT patient_id) AS active_patients, cohort_size,
    count(DISTINCT patient_id) / cohort_size AS retention
FROM activity JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
