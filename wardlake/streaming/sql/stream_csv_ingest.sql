SELECT file_name, count(*) AS records, count(*) FILTER (loaded) AS loaded_rows,
    count(*) FILTER (NOT loaded) AS refused_rows
FROM export_records GROUP BY file_name
