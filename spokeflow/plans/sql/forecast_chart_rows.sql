-- uses: numbered_series, predict_station_balance, station_name_keys
WITH steps AS (
    SELECT station, unnest(range(-167, 25))::INT AS step, startdate + to_hours(unnest(range(-168, 24))) AS startdate
    FROM predict_station_balance forecasts WHERE forecasts.step = 1 AND station IN (SELECT station FROM numbered_series)
)
SELECT station, title, step, startdate, balance AS actual, forecast
FROM steps JOIN (SELECT DISTINCT station, title FROM station_name_keys) USING (station)
LEFT JOIN numbered_series USING (station, startdate) LEFT JOIN predict_station_balance USING (station, step, startdate)
