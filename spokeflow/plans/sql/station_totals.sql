-- uses: station_hourly_flows
SELECT coalesce(station, 'TOTAL') AS station, coalesce(-sum(outflow), 0)::BIGINT AS departures,
       coalesce(sum(inflow), 0)::BIGINT AS arrivals, departures + arrivals AS total
FROM station_hourly_flows flows GROUP BY ROLLUP (flows.station)
