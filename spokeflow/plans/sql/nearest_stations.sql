-- uses: current_stations
WITH located AS (SELECT * FROM current_stations WHERE abs(lat) <= 90 AND abs(lon) <= 180), pairs AS (
    SELECT a.station, b.station AS neighbour,
           2 * 6371000 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) AS distance_m
    FROM located a JOIN located b ON a.station != b.station
)
SELECT station, row_number() OVER (PARTITION BY station ORDER BY round(distance_m, 3), neighbour)::INT AS place,
       neighbour, distance_m
FROM pairs QUALIFY place <= 5
