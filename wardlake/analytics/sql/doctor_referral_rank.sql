WITH RECURSIVE steps AS (
    SELECT lag(doctor_id) OVER (PARTITION BY patient_id ORDER BY visit_date, appointment_id)
        AS source, doctor_id AS target
    FROM completed WHERE patient_id IS NOT NULL AND visit_date IS NOT NULL QUALIFY source <> target
), nodes AS (
    SELECT doctor_id, count(*) FILTER (doctor_id = target) AS handed_in,
        count(*) FILTER (doctor_id = source) AS handed_out, count(*) OVER () AS n
    FROM (SELECT *, unnest([source, target]) AS doctor_id FROM steps) GROUP BY doctor_id
), scores AS (
    SELECT *, 1 / n AS score, 0 AS iteration FROM nodes
    UNION ALL
    SELECT doctor_id, handed_in, handed_out, n,
        0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(handed_out = 0, score, 0)) OVER () / n),
        iteration + 1
    FROM scores LEFT JOIN (
        SELECT target, sum(score / handed_out) AS received
        FROM scores JOIN steps ON source = doctor_id GROUP BY target
    ) ON target = doctor_id
    WHERE iteration < 20
)
SELECT doctor_id, handed_in, handed_out, score FROM scores WHERE iteration = 20
