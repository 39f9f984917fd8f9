SELECT appointment_id, doctor_id, department, status, bill_amount, rating, visit_date, time_of_day,
    age_group, ingest_seq
FROM visits
