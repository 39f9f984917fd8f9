WITH checked (dataset, id, needed, amount, status) AS (
    SELECT 'raw_appointments', appointment_id, doctor_id::VARCHAR, ${number: bill_amount}, status
    FROM raw_appointments
    UNION ALL SELECT 'patients', patient_id, birth_date, NULL, NULL FROM patients
    UNION ALL SELECT 'doctors', doctor_id, department, NULL, NULL FROM doctors
    UNION ALL SELECT 'admissions', admission_id, doctor_id::VARCHAR, NULL, NULL FROM admissions
    UNION ALL SELECT 'billing', bill_id, patient_id::VARCHAR, amount, NULL FROM billing
    UNION ALL SELECT 'treatments', treatment_id, doctor_id::VARCHAR, charge, status FROM treatments
), listed (name, rule_count) AS (
    VALUES ('raw_appointments', 5), ('patients', 3), ('doctors', 3), ('admissions', 3),
        ('billing', 4), ('treatments', 5)
)
SELECT *, violations = 0 AS passed
FROM (
    SELECT name AS dataset,
        unnest(['not_empty', 'no_duplicates', 'no_nulls', 'positive', 'valid_values'][:rule_count])
            AS rule_name,
        count(dataset) AS rows_checked,
        unnest([
            (count(dataset) = 0)::BIGINT,
            count(dataset) - count(DISTINCT [id]) FILTER (dataset IS NOT NULL),
            count(dataset) - count(needed),
            count(*) FILTER (amount <= 0),
            count(*) FILTER (status NOT IN ('completed', 'cancelled', 'no_show'))
        ][:rule_count]) AS violations
    FROM listed LEFT JOIN checked ON dataset = name GROUP BY name, rule_count)
