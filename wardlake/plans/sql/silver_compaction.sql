SELECT ${month: event_date} AS visit_month, count(*) AS row_count,
    round(sum(exact_amount), 2)::DOUBLE AS revenue, max(ingest_seq) AS last_ingest_seq
FROM merged_visits GROUP BY visit_month
