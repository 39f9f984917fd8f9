WITH profiles AS (
    SELECT patient_id, ${title: city} AS city,
        (SELECT count(*) FROM completed WHERE patient_id = p.patient_id) AS visits,
        (SELECT max(visit_date) FROM completed WHERE patient_id = p.patient_id) AS last_visit,
        (SELECT count(*) FROM stays WHERE patient_id = p.patient_id) AS admissions,
        (SELECT count(*) FROM ordered_treatments WHERE patient_id = p.patient_id) AS treatments,
        (SELECT coalesce(sum(amount), 0) FROM bills WHERE patient_id = p.patient_id)::DOUBLE
            AS billed,
        (SELECT doctor_id FROM completed WHERE patient_id = p.patient_id
            GROUP BY doctor_id ORDER BY count(*) DESC, doctor_id LIMIT 1) AS main_doctor_id
    FROM (SELECT DISTINCT ON (patient_id) * FROM patients ORDER BY patient_id, updated_at DESC) AS p
)
SELECT profiles.*, ${title: department} AS main_department
FROM profiles LEFT JOIN doctors ON doctor_id = main_doctor_id
