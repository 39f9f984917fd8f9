SELECT 'bronze' AS layer, 'bronze' AS step, count(*) AS row_count FROM raw_appointments
UNION ALL SELECT 'silver', 'silver', count(*) FROM visits
UNION ALL SELECT 'gold', 'entity_kpis', count(*) FROM (SELECT DISTINCT doctor_id FROM completed)
UNION ALL SELECT 'gold', 'category_kpis', count(*) FROM (SELECT DISTINCT department FROM completed)
UNION ALL SELECT 'gold', 'daily_trends', count(*) FROM (SELECT DISTINCT event_date FROM completed)
