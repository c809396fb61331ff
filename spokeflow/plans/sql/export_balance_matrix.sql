-- uses: coded_od_cube
SELECT date_code, station_code, startdate, station_name, sum(change)::BIGINT AS balance
FROM (SELECT date_code, startdate, unnest([so_code, sd_code]) AS station_code,
             unnest([startstation, endstation]) AS station_name, unnest([-nooftrips, nooftrips]) AS change
      FROM coded_od_cube)
GROUP BY ALL HAVING balance != 0
