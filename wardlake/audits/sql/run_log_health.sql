WITH runs AS (
    SELECT *, status = 'success' AS good,
        row_number() OVER (PARTITION BY project ORDER BY started, status = 'success') AS run_no
    FROM run_logs
), streaks AS (
    SELECT *, run_no - max(if(good, run_no, 0)) OVER (PARTITION BY project ORDER BY run_no) AS streak
    FROM runs
)
SELECT project, count(*) AS runs, count(*) FILTER (NOT good) AS failed_runs,
    count(*) FILTER (NOT good AND error LIKE 'Quality FAILED%') AS gate_failures,
    max(streak) AS longest_failure_streak, NOT arg_max(good, run_no) AS last_run_failed,
    median(secs::DOUBLE) FILTER (good) AS median_secs,
    sum(dropped) FILTER (good) / nullif(sum(bronze) FILTER (good), 0) AS dropped_share
FROM streaks GROUP BY project
