WITH seen AS (
    SELECT doctor_id, count(*) AS visit_count, round(sum(exact_amount), 2) AS earned,
        ${ratio: sum(exact_rating); count(*)} AS avg_rating
    FROM completed GROUP BY doctor_id
), scores AS (
    SELECT d.doctor_id, ${title: department} AS department,
        coalesce(visit_count, 0) AS completed_visits,
        (SELECT count(*) FROM visits WHERE doctor_id = d.doctor_id AND status = 'no_show')
            AS no_shows,
        coalesce(earned, 0)::DOUBLE AS revenue, avg_rating,
        (SELECT count(*) FROM stays WHERE doctor_id = d.doctor_id) AS admissions
    FROM doctors AS d LEFT JOIN seen USING (doctor_id)
)
SELECT *, (rank() OVER (PARTITION BY department ORDER BY revenue DESC))::INT AS department_rank
FROM scores
