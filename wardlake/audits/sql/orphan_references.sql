WITH listed AS (
    SELECT child_table,
        unnest(['patient_id', 'doctor_id', 'appointment_id', 'admission_id'][:width]) AS child_column
    FROM (VALUES ('raw_appointments', 2), ('admissions', 2), ('billing', 4), ('treatments', 4))
        AS children (child_table, width)
    EXCEPT SELECT 'billing', 'doctor_id'
), used AS (
    SELECT * FROM (
        SELECT 'treatments' AS child_table, patient_id, doctor_id, appointment_id, admission_id
        FROM treatments
        UNION ALL SELECT 'billing', patient_id, NULL, appointment_id, admission_id FROM billing
        UNION ALL SELECT 'admissions', patient_id, doctor_id, NULL, NULL FROM admissions
        UNION ALL SELECT 'raw_appointments', patient_id, doctor_id, NULL, NULL FROM raw_appointments
    ) UNPIVOT INCLUDE NULLS (
        id FOR child_column IN (patient_id, doctor_id, appointment_id, admission_id))
), known (child_column, id) AS (
    SELECT 'patient_id', patient_id FROM patients
    UNION SELECT 'doctor_id', doctor_id FROM doctors
    UNION SELECT 'appointment_id', appointment_id FROM raw_appointments
    UNION SELECT 'admission_id', admission_id FROM admissions
)
SELECT child_table, child_column, count(used.child_table) AS child_rows,
    count(used.child_table) - count(used.id) AS null_rows,
    count(used.id) - count(known.id) AS orphan_rows,
    count(DISTINCT used.id) - count(DISTINCT known.id) AS orphan_ids
FROM listed LEFT JOIN used USING (child_table, child_column) LEFT JOIN known USING (child_column, id)
GROUP BY child_table, child_column
