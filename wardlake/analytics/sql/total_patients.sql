WITH known AS (SELECT DISTINCT patient_id FROM patients),
seen AS (SELECT DISTINCT patient_id FROM completed WHERE patient_id IS NOT NULL),
taken_in AS (SELECT DISTINCT patient_id FROM admissions WHERE patient_id IS NOT NULL),
either AS (FROM seen UNION FROM taken_in)
SELECT (SELECT count(*) FROM known) AS registered, (SELECT count(*) FROM seen) AS visited,
    (SELECT count(*) FROM taken_in) AS admitted, (SELECT count(*) FROM either) AS served,
    (SELECT count(*) FROM (FROM seen INTERSECT FROM taken_in)) AS visited_and_admitted,
    (SELECT count(*) FROM (FROM known EXCEPT FROM either)) AS never_served,
    (SELECT count(*) FROM (FROM either EXCEPT FROM known)) AS unregistered
