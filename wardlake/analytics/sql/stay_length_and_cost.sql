SELECT upper(trim(diagnosis_code, ' ')) AS diagnosis_code, count(*) AS stays,
    avg(days) AS mean_days, median(days) AS median_days, sum(given)::BIGINT AS treatments,
    coalesce(sum(cost), 0)::DOUBLE AS billed, billed / nullif(sum(days), 0) AS billed_per_day
FROM (
    SELECT diagnosis_code, date_diff('microsecond', admitted_at, discharged_at) / 86400e6 AS days,
        (SELECT count(*) FROM ordered_treatments WHERE admission_id = stays.admission_id) AS given,
        (SELECT sum(amount) FROM bills WHERE admission_id = stays.admission_id) AS cost
    FROM stays WHERE discharged_at >= admitted_at)
GROUP BY 1
