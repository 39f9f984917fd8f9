WITH RECURSIVE items AS (
    SELECT DISTINCT admission_id, treatment_name AS name FROM ordered_treatments
    WHERE admission_id IS NOT NULL AND treatment_name <> '' AND status = 'completed'
), baskets AS (
    SELECT count(DISTINCT admission_id) FROM items
), frequent AS (
    SELECT admission_id, [name] AS names FROM items
    UNION ALL
    SELECT admission_id, list_append(names, name) FROM frequent JOIN items USING (admission_id)
    WHERE name > names[-1]
    QUALIFY count(*) OVER (PARTITION BY names, name) >= greatest(3, 0.005 * (FROM baskets))
)
SELECT array_to_string(names, ' + ') AS bundle, len(names)::INT AS bundle_size, count(*) AS stays,
    count(*) / (FROM baskets) AS support
FROM frequent WHERE len(names) > 1 GROUP BY names
