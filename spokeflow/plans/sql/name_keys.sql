-- The station key of every name in trips and requests.
WITH lowered AS (
    SELECT name, lower(trim(name, E' \t\r\n')) AS plain
    FROM (SELECT start_station_name AS name FROM rentals UNION SELECT end_station_name FROM rentals
          UNION SELECT origin FROM trip_requests UNION SELECT destination FROM trip_requests)
)
SELECT name, regexp_replace(regexp_replace(plain, '[, ]', '_', 'g'), '[.()&'']', '', 'g') AS station
FROM lowered
