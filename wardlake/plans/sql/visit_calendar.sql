SELECT appointment_id, visit_date, event_hour, event_month, event_date, is_weekend, time_of_day
FROM visits
