SELECT grouping(city, age_group, gender)::INT AS totals_mask, city, age_group, gender,
    count(*) AS visits, count(*) FILTER (status = 'cancelled') AS cancelled,
    count(*) FILTER (status = 'no_show') AS no_shows,
    cancelled / count(*) AS cancel_rate, no_shows / count(*) AS no_show_rate
FROM visits GROUP BY CUBE (city, age_group, gender) HAVING count(*) > 0
