-- uses: station_readings
SELECT translate(lower(trim(station_name, E' \t\r\n')), ', .()&''', '__') AS station,
       station_name, s_id, polled_at, lat, lon, bikes, empty_docks, standard_bikes, e_bikes, docks
FROM station_readings WHERE station_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station ORDER BY polled_at DESC, poll_id DESC, place DESC) = 1
