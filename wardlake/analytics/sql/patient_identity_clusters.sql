WITH RECURSIVE claims (patient_id, kind, claim) AS (
    SELECT patient_id, 'email', ${lower: email} FROM patients
    UNION SELECT patient_id, 'insurance_no', ${lower: insurance_no} FROM patients
), links AS (
    SELECT a.patient_id AS source, b.patient_id AS target
    FROM claims AS a JOIN claims AS b USING (kind, claim) WHERE claim <> ''
), reached AS (
    SELECT patient_id, patient_id AS other FROM patients
    UNION SELECT patient_id, target FROM reached JOIN links ON source = other
)
SELECT patient_id, min(other) AS person_id, count(DISTINCT other) AS id_count
FROM reached GROUP BY patient_id
