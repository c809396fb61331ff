-- uses: readable_lines
SELECT files.file_id,
       count(lines.line_id) AS n_lines,
       count(lines.line_id) - count(readable.line_id) AS n_unreadable,
       count(readable.line_id) - count(start_date) AS n_bad_start,
       count(start_date) AS n_trips,
       count(start_date) FILTER (duration IS NULL) AS n_no_duration,
       count(start_date) FILTER (start_station_name IS NULL OR end_station_name IS NULL) AS n_no_station,
       min(start_date) AS first_start,
       max(start_date) AS last_start
FROM select_trip_files files
LEFT JOIN trip_lines lines ON lines.file_id = files.file_id AND csv_line != ''
LEFT JOIN readable_lines readable ON readable.line_id = lines.line_id
WHERE selected GROUP BY files.file_id
