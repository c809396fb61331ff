-- uses: select_trip_files
-- The well-formed lines of the selected files, typed by their own header.
WITH records AS (
    SELECT line, list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')) AS fields
    FROM (SELECT csv_line AS line FROM trip_lines UNION SELECT header_line FROM trip_files)
    WHERE regexp_full_match(line || ',', '(?:(?:"(?:[^"]|"")*"|[^",]*),)+')
), cells AS (
    SELECT line_id, file_id, translate(lower(unnest(head.fields)), ' _', '') AS name, unnest(body.fields) AS cell
    FROM trip_lines JOIN trip_files USING (file_id) JOIN select_trip_files USING (file_id)
    JOIN records head ON head.line = header_line JOIN records body ON body.line = csv_line
    WHERE selected AND len(head.fields) = len(body.fields)
), typed AS (
    SELECT *, if(regexp_full_match(cell, '-?\d{1,18}'), try_cast(cell AS BIGINT), NULL) AS number,
           if(regexp_full_match(cell, '(\d\d/\d\d/\d{4}|\d{4}-\d\d-\d\d) ([01]\d|2[0-3]):\d\d(:\d\d)?'),
              try_strptime(cell, ['%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']),
              NULL) AS moment
    FROM cells
)
SELECT line_id, file_id,
       max(number) FILTER (name IN ('rentalid', 'number')) AS rental_id,
       coalesce(max(number) FILTER (name IN ('duration', 'durationseconds')),
                max(number // 1000) FILTER (name = 'totalduration(ms)')) AS duration,
       max(number) FILTER (name IN ('bikeid', 'bikenumber')) AS bike_id,
       max(moment) FILTER (name = 'startdate') AS start_date,
       max(number) FILTER (name IN ('startstationid', 'startstationnumber')) AS start_station_id,
       max(cell) FILTER (name IN ('startstationname', 'startstation')) AS start_station_name,
       max(moment) FILTER (name = 'enddate') AS end_date,
       max(number) FILTER (name IN ('endstationid', 'endstationnumber')) AS end_station_id,
       max(cell) FILTER (name IN ('endstationname', 'endstation')) AS end_station_name
FROM typed GROUP BY line_id, file_id
