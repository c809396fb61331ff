SELECT file_id,
       trim(listed_name, E' \t\r\n') AS file_name,
       file_name LIKE '%csv' AS selected,
       file_name LIKE '%2_csv' OR file_name LIKE '%3_csv' AS named_ebike,
       CASE WHEN contains(header_line, 'Total duration (ms)') THEN 'ebike'
            WHEN contains(header_line, 'Duration_Seconds') THEN 'variant'
            WHEN contains(header_line, 'Rental Id') THEN 'early'
            ELSE 'unknown' END AS layout
FROM trip_files
