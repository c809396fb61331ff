-- uses: counted_trips
SELECT start_key AS origin_station, end_key AS destination_station, count(*) AS trips,
       median(duration::DOUBLE) AS median_duration
FROM counted_trips WHERE duration > 0 AND duration < 3600 GROUP BY ALL
