-- uses: numbered_series, predict_station_balance
SELECT station, file_path, count(forecast) AS n_hours, avg(abs(balance - forecast)) AS mae,
       sqrt(avg((balance - forecast) ** 2)) AS rmse
FROM numbered_series
LEFT JOIN latest_models USING (station)
LEFT JOIN predict_station_balance USING (station, startdate)
GROUP BY ALL
