-- uses: name_keys
-- The completed trips between two named stations, with both station keys.
SELECT start_date, date_trunc('hour', start_date) AS startdate, duration,
       starts.name AS startstation, ends.name AS endstation, starts.station AS start_key, ends.station AS end_key,
       startdate BETWEEN TIMESTAMP '2020-01-01' AND TIMESTAMP '2023-06-19' AS in_history
FROM rentals
JOIN name_keys starts ON starts.name = start_station_name
JOIN name_keys ends ON ends.name = end_station_name
WHERE start_date IS NOT NULL AND duration IS NOT NULL
