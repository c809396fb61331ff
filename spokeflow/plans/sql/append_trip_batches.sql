-- uses: canonical_trips
SELECT year(landed_at)::INT AS batch_year, date_trunc('hour', start_date) AS startdate,
       start_station_name AS startstation, end_station_name AS endstation, count(duration) AS nooftrips
FROM canonical_trips JOIN trip_files USING (file_id)
WHERE start_station_name IS NOT NULL AND end_station_name IS NOT NULL GROUP BY ALL
