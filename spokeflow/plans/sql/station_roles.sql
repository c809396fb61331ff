SELECT coalesce(start_station_name, end_station_name) AS station_name,
       CASE WHEN start_station_name IS NULL THEN 'end_only'
            WHEN end_station_name IS NULL THEN 'start_only' ELSE 'both' END AS station_role
FROM (SELECT DISTINCT start_station_name FROM rentals)
FULL JOIN (SELECT DISTINCT end_station_name FROM rentals) ON start_station_name = end_station_name
WHERE station_name IS NOT NULL
