-- uses: station_readings
SELECT s_id, date_trunc('hour', polled_at) AS startdate, count(*) AS readings, avg(bikes) AS mean_bikes,
       min(bikes) AS min_bikes, max(bikes) AS max_bikes, count(*) FILTER (bikes = 0) AS empty_readings,
       count(*) FILTER (empty_docks = 0) AS full_readings
FROM (SELECT DISTINCT * FROM station_readings) WHERE s_id IS NOT NULL AND docks IS NOT NULL GROUP BY ALL
