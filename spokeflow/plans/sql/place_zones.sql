-- uses: event_calendar, zone_boxes
-- The zone and zone flags of every event position.
WITH places AS (
    SELECT *, try_cast(regexp_extract(event_latitude, '^-?\d+(\.\d+)?$') AS DOUBLE) AS lat,
           try_cast(regexp_extract(event_longitude, '^-?\d+(\.\d+)?$') AS DOUBLE) AS lon
    FROM (SELECT event_latitude, event_longitude FROM event_calendar
          UNION SELECT event_latitude, event_longitude FROM future_covariates)
), zoned AS (
    SELECT [event_latitude, event_longitude] AS place,
           if(place[1] = 'City-wide', 'City-wide', coalesce(arg_min(boxes.zone, area), 'Other')) AS zone
    FROM places LEFT JOIN zone_boxes boxes ON lat > south AND lat < north AND lon > west AND lon < east GROUP BY place
)
SELECT *, (zone IN ('Central', 'City-wide'))::INT AS zone_central, (zone IN ('North', 'City-wide'))::INT AS zone_north,
       (zone IN ('West', 'City-wide'))::INT AS zone_west, (zone IN ('South_West', 'City-wide'))::INT AS zone_south_west,
       (zone IN ('South_East', 'City-wide'))::INT AS zone_south_east, (zone IN ('East', 'City-wide'))::INT AS zone_east
FROM zoned
