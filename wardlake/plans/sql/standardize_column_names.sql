WITH headers AS (
    SELECT file_name, line_no AS header_no, list_transform(
        fields, lambda name: trim(regexp_replace(lower(name), '[^a-z0-9]+', '_', 'g'), '_')
    ) AS names
    FROM export_lines QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name)
)
SELECT file_name,
    fields[list_position(names, 'appointment_id')] AS appointment_id,
    fields[list_position(names, 'doctor_id')] AS doctor_id,
    fields[list_position(names, 'patient_id')] AS patient_id,
    fields[list_position(names, 'department')] AS department,
    fields[list_position(names, 'city')] AS city,
    fields[list_position(names, 'status')] AS status,
    fields[list_position(names, 'gender')] AS gender,
    fields[list_position(names, 'age')] AS age,
    fields[list_position(names, 'bill_amount')] AS bill_amount,
    fields[list_position(names, 'rating')] AS rating,
    fields[list_position(names, 'wait_time_mins')] AS wait_time_mins,
    fields[list_position(names, 'visit_date')] AS visit_date,
    fields[list_position(names, 'notes')] AS notes
FROM export_lines JOIN headers USING (file_name)
WHERE line_no > header_no AND len(fields) = len(names)
