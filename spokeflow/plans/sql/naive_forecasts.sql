-- uses: numbered_series
SELECT val.station, val.startdate, val.balance AS actual, last_hour.balance AS naive_1, last_day.balance AS naive_24,
       naive_24 - naive_1 AS naive_adjusted
FROM numbered_series val
JOIN numbered_series last_hour ON last_hour.station = val.station AND last_hour.startdate = '2022-12-30 23:00:00'
JOIN numbered_series last_day ON last_day.station = val.station
    AND last_day.startdate = TIMESTAMP '2022-12-30' + to_hours(hour(val.startdate))
WHERE val.split = 'val'
