-- uses: route_durations, predicted_availability
WITH timed AS (
    SELECT request_id, starts.station AS origin_station, ends.station AS destination_station,
           median_duration AS duration,
           date_trunc('hour', depart_at) AS depart_hour,
           date_trunc('hour', depart_at + to_seconds(coalesce(median_duration, 0))) AS arrive_hour
    FROM trip_requests
    LEFT JOIN name_keys starts ON starts.name = origin
    LEFT JOIN name_keys ends ON ends.name = destination
    LEFT JOIN route_durations routes
        ON routes.origin_station = starts.station AND routes.destination_station = ends.station
), weather AS (
    SELECT startdate, measure, amount FROM future_covariates UNPIVOT (amount FOR measure IN (temperature, rainfall))
    WHERE NOT isnan(amount) GROUP BY startdate, measure, amount
    QUALIFY row_number() OVER (PARTITION BY startdate, measure ORDER BY count(*) DESC, amount) = 1
)
SELECT timed.*, origins.bikes, destinations.free_docks,
       (SELECT amount FROM weather WHERE startdate = depart_hour AND measure = 'temperature') AS temperature,
       (SELECT amount FROM weather WHERE startdate = depart_hour AND measure = 'rainfall') AS rainfall,
       CASE WHEN origins.bikes < 1 OR destinations.free_docks < 1 THEN false
            WHEN origins.bikes >= 1 AND destinations.free_docks >= 1 THEN true END AS feasible
FROM timed
LEFT JOIN predicted_availability origins ON origins.station = origin_station AND origins.startdate = depart_hour
LEFT JOIN predicted_availability destinations
    ON destinations.station = destination_station AND destinations.startdate = arrive_hour
