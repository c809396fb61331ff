-- uses: station_readings
SELECT poll_id, polled_at AS time_api, station_name, lat AS s_lat, lon AS s_lon, bikes AS s_num_bikes,
       empty_docks AS s_num_empty_docks, docks AS s_num_docks, s_id
FROM station_readings
