-- uses: station_roles, station_zones
SELECT station_name, coalesce(area, '7') AS area FROM station_roles LEFT JOIN station_zones USING (station_name)
