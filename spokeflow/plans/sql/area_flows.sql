-- uses: counted_trips, station_areas
SELECT starts.area AS start_area, ends.area AS end_area, isodow(start_date) >= 6 AS weekend,
       hour(start_date)::INT AS hour_of_day, count(*) AS trips
FROM counted_trips JOIN station_areas starts ON starts.station_name = startstation
JOIN station_areas ends ON ends.station_name = endstation GROUP BY ALL
