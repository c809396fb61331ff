-- uses: plan_trips, nearest_stations
WITH shortages AS (
    SELECT request_id, 'origin' AS side, origin_station AS station, depart_hour AS needed_at
    FROM plan_trips WHERE bikes < 1
    UNION ALL
    SELECT request_id, 'destination', destination_station, arrive_hour
    FROM plan_trips WHERE free_docks < 1
), offers AS (
    SELECT request_id, side, neighbour AS alternative, distance_m, if(side = 'origin', bikes, free_docks) AS available
    FROM shortages JOIN nearest_stations USING (station)
    JOIN predicted_availability stock ON stock.station = neighbour AND startdate = needed_at
    WHERE available >= 1 QUALIFY row_number() OVER (PARTITION BY request_id, side ORDER BY place) = 1
)
SELECT * FROM shortages LEFT JOIN offers USING (request_id, side)
