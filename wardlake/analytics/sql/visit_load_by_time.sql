SELECT department, is_weekend, time_of_day, count(*) AS visits,
    count(*) FILTER (status = 'completed') AS completed_visits,
    coalesce(sum(exact_amount) FILTER (status = 'completed'), 0)::DOUBLE AS revenue,
    avg(wait_time_mins) FILTER (status = 'completed' AND wait_time_mins >= 0) AS avg_wait,
    count(*) / sum(count(*)) OVER (PARTITION BY department) AS department_share
FROM visits GROUP BY department, is_weekend, time_of_day
