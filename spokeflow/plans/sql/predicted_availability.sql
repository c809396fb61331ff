-- uses: current_stations, predict_station_balance
SELECT station, startdate,
       list_reduce(list_prepend(stock, changes),
                   lambda so_far, change: least(greatest(so_far + change, 0), docks)) AS bikes,
       docks - bikes AS free_docks, docks
FROM (SELECT station, startdate, bikes::DOUBLE AS stock, docks,
             list(forecast) OVER (PARTITION BY station ORDER BY step) AS changes
      FROM current_stations JOIN predict_station_balance USING (station)
      WHERE docks IS NOT NULL AND date_diff('hour', date_trunc('hour', polled_at), startdate) BETWEEN 1 AND 168
      QUALIFY count(*) OVER (PARTITION BY station) = 168)
