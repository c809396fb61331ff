-- uses: station_hourly_flows
SELECT startdate, station, balance FROM station_hourly_flows
