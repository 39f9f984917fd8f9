-- The tables that the other statements build on.
WITH messages AS (
    SELECT *, 'raw_appointments' AS source_table, 'main' AS delivery FROM raw_appointments
    UNION ALL BY NAME
    SELECT *, 'appointment_updates' AS source_table, 'batch_' || batch_id AS delivery
    FROM appointment_updates
), typed AS (
    SELECT * EXCLUDE (channel, batch_id, source_table) REPLACE (
        ${number: bill_amount} AS bill_amount,
        ${number: rating} AS rating,
        ${integer: age} AS age,
        ${integer: wait_time_mins} AS wait_time_mins,
        ${time: visit_date} AS visit_date)
    FROM messages
), valid AS (
    SELECT * FROM typed
    WHERE appointment_id IS NOT NULL AND doctor_id IS NOT NULL AND bill_amount > 0
), filled AS (
    SELECT * REPLACE (
        coalesce(rating, 4.0) AS rating,
        CASE WHEN NOT isnan(tip_amount) THEN tip_amount ELSE 0 END AS tip_amount)
    FROM valid
), versions AS (
    SELECT * REPLACE (
            ${title: department} AS department, ${title: city} AS city,
            ${lower: status} AS status, ${lower: gender} AS gender),
        hour(visit_date)::INT AS event_hour,
        month(visit_date)::INT AS event_month,
        visit_date::DATE AS event_date,
        isodow(visit_date) >= 6 AS is_weekend,
        CASE WHEN hour(visit_date) BETWEEN 6 AND 11 THEN 'Morning'
             WHEN hour(visit_date) BETWEEN 12 AND 16 THEN 'Afternoon'
             WHEN hour(visit_date) BETWEEN 17 AND 20 THEN 'Evening'
             ELSE 'Night' END AS time_of_day,
        CASE WHEN age < 18 THEN 'Child' WHEN age < 60 THEN 'Adult' ELSE 'Senior' END AS age_group,
        bill_amount::VARCHAR::DECIMAL(31, 10) AS exact_amount,
        rating::VARCHAR::DECIMAL(31, 10) AS exact_rating
    FROM filled
), delivered_visits AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY delivery, appointment_id ORDER BY received_at DESC, ingest_seq DESC) = 1
), visits AS (
    SELECT * EXCLUDE (delivery) FROM delivered_visits WHERE delivery = 'main'
), completed AS (
    SELECT * FROM visits WHERE status = 'completed'
), merged_visits AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY appointment_id
        ORDER BY received_at DESC, ingest_seq DESC, delivery <> 'main') = 1
), stays AS (
    SELECT DISTINCT * REPLACE (${title: department} AS department) FROM admissions
), bills AS (
    SELECT DISTINCT * REPLACE (${title: department} AS department, ${title: payer} AS payer)
    FROM billing
), ordered_treatments AS (
    SELECT DISTINCT * REPLACE (
        ${title: treatment_name} AS treatment_name, ${lower: status} AS status)
    FROM treatments
), export_lines AS (
    SELECT file_name, line_no, line, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(
            CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
    ) AS fields
    FROM (
        SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT *, string_split_regex(csv_text, '\r?\n') AS lines FROM appointment_files))
    WHERE trim(line, ' ') <> ''
), export_records AS (
    SELECT file_name, fields,
        file_name IN (
            SELECT file_name FROM export_lines
            WHERE line_no = 1
              AND line = 'appointment_id,doctor_id,patient_id,department,city,status,gender,age,'
                  || 'bill_amount,rating,wait_time_mins,visit_date,notes')
        AND len(fields) = 13
        AND list_bool_and(list_transform(fields[1:3], lambda id: id IS NULL
            OR (regexp_full_match(id, '[+-]?\d+') AND try_cast(id AS BIGINT) IS NOT NULL))
        ) AS loaded
    FROM export_lines WHERE line_no > 1
)
