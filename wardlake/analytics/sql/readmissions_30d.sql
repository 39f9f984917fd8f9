SELECT own.admission_id, own.patient_id, own.discharged_at, later.admission_id AS next_admission_id,
    date_diff('microsecond', own.discharged_at, later.admitted_at) / 86400e6 AS gap_days,
    coalesce(gap_days <= 30, false) AS readmitted
FROM stays AS own LEFT JOIN stays AS later ON later.patient_id = own.patient_id
    AND later.admitted_at > own.discharged_at AND later.transfer_from IS NULL
WHERE own.patient_id IS NOT NULL AND own.discharged_at >= own.admitted_at
QUALIFY row_number() OVER (
    PARTITION BY own.admission_id ORDER BY later.admitted_at, later.admission_id) = 1
