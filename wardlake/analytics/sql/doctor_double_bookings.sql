WITH booked AS (SELECT * FROM visits WHERE status IN ('completed', 'no_show'))
SELECT own.appointment_id, own.doctor_id, own.visit_date, count(*) AS clashes
FROM booked AS own JOIN booked AS other
    ON other.doctor_id = own.doctor_id AND other.appointment_id <> own.appointment_id
    AND other.visit_date > own.visit_date - INTERVAL 15 MINUTES
    AND other.visit_date < own.visit_date + INTERVAL 15 MINUTES
GROUP BY ALL
