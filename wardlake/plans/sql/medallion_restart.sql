SELECT 'bronze' AS table_name, count(*) AS row_count, count(DISTINCT appointment_id) AS records,
    NULL::DOUBLE AS revenue
FROM raw_appointments
UNION ALL SELECT 'silver', count(*), count(*), sum(exact_amount)::DOUBLE FROM visits
UNION ALL SELECT 'entity_kpis', count(*), coalesce(sum(n), 0)::BIGINT, sum(total)::DOUBLE
FROM (SELECT count(*) AS n, round(sum(exact_amount), 2) AS total FROM completed GROUP BY doctor_id)
UNION ALL SELECT 'category_kpis', count(*), coalesce(sum(n), 0)::BIGINT, sum(total)::DOUBLE
FROM (SELECT count(*) AS n, round(sum(exact_amount), 0) AS total FROM completed GROUP BY department)
UNION ALL SELECT 'daily_trends', count(*), coalesce(sum(n), 0)::BIGINT, sum(total)::DOUBLE
FROM (SELECT count(*) AS n, round(sum(exact_amount), 2) AS total FROM completed GROUP BY event_date)
