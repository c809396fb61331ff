SELECT date_trunc('hour', start_date) AS startdate, start_station_name AS startstation,
       end_station_name AS endstation, count(duration) AS nooftrips
FROM rentals WHERE start_date IS NOT NULL AND start_station_name IS NOT NULL AND end_station_name IS NOT NULL
GROUP BY ALL
