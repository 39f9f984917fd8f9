WITH RECURSIVE traced AS (
    SELECT admission_id, admission_id AS origin_id, admitted_at AS origin_admitted_at, 0 AS transfers
    FROM stays WHERE transfer_from IS NULL OR transfer_from NOT IN (SELECT admission_id FROM stays)
    UNION ALL
    SELECT stays.admission_id, origin_id, origin_admitted_at, transfers + 1
    FROM traced JOIN stays ON transfer_from = traced.admission_id
)
SELECT admission_id, origin_id, origin_admitted_at, transfers, origin_id IS NULL AS in_loop
FROM stays LEFT JOIN traced USING (admission_id)
