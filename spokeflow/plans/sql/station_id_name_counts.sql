SELECT side, station_id, station_name, count(*) AS n_rows,
       row_number() OVER (PARTITION BY side, station_id ORDER BY count(*) DESC, station_name)::INT AS place
FROM (SELECT unnest(['start', 'end']) AS side, unnest([start_station_id, end_station_id]) AS station_id,
             unnest([start_station_name, end_station_name]) AS station_name FROM rentals)
WHERE station_id IS NOT NULL AND station_name IS NOT NULL GROUP BY side, station_id, station_name
