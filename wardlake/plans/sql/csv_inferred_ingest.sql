WITH headers AS (
    SELECT file_name, line_no AS header_no, list_transform(
        fields, lambda name: trim(regexp_replace(lower(name), '[^a-z0-9]+', '_', 'g'), '_')
    ) AS names
    FROM export_lines QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name)
), cells AS (
    SELECT file_name, column_name, CASE WHEN line_no > header_no AND len(fields) = len(names)
        THEN fields[list_position(names, column_name)] END AS cell
    FROM (SELECT *, unnest(list_distinct(names)) AS column_name FROM headers)
    JOIN export_lines USING (file_name)
    WHERE column_name <> ''
), kinds AS (
    SELECT file_name, column_name, count(cell) AS filled_rows, CASE count(cell)
        WHEN 0 THEN 'string'
        WHEN count(${integer: cell}) THEN 'int'
        WHEN count(try_cast(cell AS BIGINT)) FILTER (regexp_full_match(cell, '\s*[+-]?\d+\s*'))
            THEN 'bigint'
        WHEN count(${number: cell}) THEN 'double'
        WHEN count(${date: cell}) THEN 'date'
        WHEN count(${time: cell}) THEN 'timestamp'
        WHEN count(*) FILTER (lower(cell) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string' END AS kind
    FROM cells GROUP BY column_name, ROLLUP (file_name)
)
SELECT own.file_name, column_name, own.kind AS file_type, whole.kind AS stored_type, own.filled_rows
FROM kinds AS own JOIN kinds AS whole USING (column_name)
WHERE own.file_name IS NOT NULL AND whole.file_name IS NULL
