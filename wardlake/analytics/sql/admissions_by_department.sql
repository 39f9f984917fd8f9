SELECT * EXCLUDE (total), ${ratio: admissions * 100.0; total} AS percent_of_all
FROM (
    SELECT department, count(*) AS admissions, count(DISTINCT patient_id) AS patients,
        count(*) - count(discharged_at) AS open_stays, sum(count(*)) OVER () AS total
    FROM stays GROUP BY department)
