WITH RECURSIVE teams AS (
    SELECT doctor_id AS head, doctor_id AS member FROM doctors
    UNION SELECT head, doctor_id FROM teams JOIN doctors ON supervisor_id = member
)
SELECT head AS doctor_id, count(DISTINCT member) AS team_size, count(appointment_id) AS team_visits,
    coalesce(sum(exact_amount), 0)::DOUBLE AS team_revenue
FROM teams LEFT JOIN completed ON completed.doctor_id = member GROUP BY head
