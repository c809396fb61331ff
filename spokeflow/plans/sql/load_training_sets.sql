-- uses: station_split_sets
SELECT station, split, count(startdate) AS n_rows, count(*) FILTER (balance != 0) AS active_hours,
       min(startdate) AS first_hour, max(startdate) AS last_hour,
       min(count(startdate)) OVER (PARTITION BY station) >= 10 AS usable
FROM (SELECT station, unnest(['train', 'val', 'test']) AS split FROM (SELECT DISTINCT station FROM station_split_sets))
LEFT JOIN station_split_sets USING (station, split) GROUP BY station, split
