WITH marked AS (
    SELECT *, coalesce(performed_at - INTERVAL 60 MINUTES > lag(performed_at) OVER (
        PARTITION BY patient_id ORDER BY performed_at), true) AS opens
    FROM ordered_treatments
    WHERE patient_id IS NOT NULL AND performed_at IS NOT NULL AND status = 'completed'
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY patient_id ORDER BY performed_at) AS session_no
    FROM marked
)
SELECT patient_id, min(performed_at) AS first_at, max(performed_at) AS last_at,
    count(*) AS treatments, coalesce(sum(charge) FILTER (charge > 0), 0)::DOUBLE AS charges
FROM numbered GROUP BY patient_id, session_no
