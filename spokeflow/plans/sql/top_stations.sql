-- uses: station_totals
SELECT measure, row_number() OVER (PARTITION BY measure ORDER BY trips DESC, station)::INT AS place, station, trips
FROM station_totals UNPIVOT (trips FOR measure IN (departures, arrivals, total))
WHERE station != 'TOTAL' QUALIFY place <= 10
