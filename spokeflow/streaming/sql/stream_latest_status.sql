-- uses: station_readings
SELECT s_id, poll_id, polled_at AS time_api, station_name, bikes AS s_num_bikes, empty_docks AS s_num_empty_docks,
       docks AS s_num_docks
FROM station_readings WHERE s_id IS NOT NULL AND docks IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s_id ORDER BY polled_at DESC, poll_id DESC, place DESC) = 1
