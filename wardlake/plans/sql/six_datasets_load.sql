WITH checked (dataset, id, ok) AS (
    SELECT 'raw_appointments', appointment_id, doctor_id IS NOT NULL AND bill_amount > 0
    FROM typed WHERE delivery = 'main'
    UNION ALL SELECT 'patients', patient_id, true FROM patients
    UNION ALL SELECT 'doctors', doctor_id, true FROM doctors
    UNION ALL SELECT 'admissions', admission_id, patient_id IS NOT NULL FROM admissions
    UNION ALL SELECT 'billing', bill_id, patient_id IS NOT NULL FROM billing
    UNION ALL SELECT 'treatments', treatment_id, patient_id IS NOT NULL FROM treatments
), counted AS (
    SELECT listed.dataset, count(checked.dataset) AS rows_read,
        count(id) FILTER (ok) AS valid_rows, count(DISTINCT id) FILTER (ok) AS stored_rows
    FROM unnest(['raw_appointments', 'patients', 'doctors', 'admissions', 'billing', 'treatments'])
        AS listed (dataset)
    LEFT JOIN checked ON checked.dataset = listed.dataset GROUP BY ALL
)
SELECT dataset, rows_read, rows_read - valid_rows AS invalid_rows,
    valid_rows - stored_rows AS duplicate_rows, stored_rows
FROM counted
