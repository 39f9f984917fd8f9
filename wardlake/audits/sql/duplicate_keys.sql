SELECT appointment_id, count(*) AS row_count, count(*) - 1 AS surplus_rows,
    count(DISTINCT ingest_seq) AS messages,
    count(DISTINCT (doctor_id, patient_id, department, city, status, gender, age, bill_amount,
        rating, wait_time_mins, visit_date, tip_amount, notes)) AS contents,
    min(received_at) AS first_received, max(received_at) AS last_received
FROM raw_appointments GROUP BY appointment_id HAVING count(*) > 1
