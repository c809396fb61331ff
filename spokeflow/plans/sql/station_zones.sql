-- uses: current_stations, zone_boxes
SELECT station, station_name, lat, lon, coalesce(arg_min(boxes.zone, boxes.area), 'Other') AS zone,
       coalesce(min(boxes.area), 'Other') AS area
FROM current_stations LEFT JOIN zone_boxes boxes ON lat > south AND lat < north AND lon > west AND lon < east
GROUP BY ALL
