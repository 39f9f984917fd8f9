SELECT doctor_id, count(*) AS visits, quantile_cont(wait_time_mins::DOUBLE, 0.5) AS median_wait,
    quantile_cont(wait_time_mins::DOUBLE, 0.9) AS p90_wait, max(wait_time_mins) AS max_wait
FROM completed WHERE wait_time_mins >= 0 GROUP BY doctor_id
