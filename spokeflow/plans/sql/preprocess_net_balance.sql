-- uses: station_hourly_flows
SELECT startdate, station, balance FROM station_hourly_flows WHERE startdate BETWEEN '2020-01-01' AND '2023-06-19'
