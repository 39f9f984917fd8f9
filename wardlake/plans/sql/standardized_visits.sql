SELECT * EXCLUDE (
    event_hour, event_month, event_date, is_weekend, time_of_day, age_group,
    exact_amount, exact_rating)
FROM visits
