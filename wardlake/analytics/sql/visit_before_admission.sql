SELECT admission_id, count(appointment_id) OVER (PARTITION BY admission_id) AS prior_visits,
    appointment_id, completed.doctor_id AS visit_doctor_id, visit_date
FROM stays LEFT JOIN completed ON completed.patient_id = stays.patient_id
    AND visit_date BETWEEN admitted_at - INTERVAL 14 DAYS AND admitted_at
QUALIFY row_number() OVER (
    PARTITION BY admission_id ORDER BY visit_date DESC, appointment_id DESC) = 1
