SELECT patient_id,
    nullif(${title: full_name}, '') AS full_name,
    ${date: birth_date} AS birth_date,
    nullif(${lower: gender}, '') AS gender,
    nullif(${title: city}, '') AS city,
    nullif(${lower: email}, '') AS email,
    nullif(${title: insurer}, '') AS insurer,
    nullif(upper(trim(insurance_no, ' ')), '') AS insurance_no,
    updated_at,
    count(*) OVER (PARTITION BY patient_id) AS versions
FROM (SELECT DISTINCT * FROM patients)
QUALIFY updated_at = max(updated_at) OVER (PARTITION BY patient_id)
