SELECT doctor_id, count(*) AS total_records, count(given) AS rated_records,
    avg(given) AS given_rating, avg(rating) AS filled_rating, count(given) / count(*) AS rated_share
FROM completed
JOIN (SELECT DISTINCT ingest_seq, rating AS given FROM typed WHERE delivery = 'main')
    USING (ingest_seq)
GROUP BY doctor_id
