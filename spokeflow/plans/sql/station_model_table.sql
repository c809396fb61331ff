-- uses: history_stations, encode_hourly_features
SELECT station, startdate, coalesce(COLUMNS(* EXCLUDE (station, startdate)), 0)
FROM (SELECT unnest((FROM history_stations)) AS station, * FROM encode_hourly_features)
LEFT JOIN preprocess_net_balance USING (station, startdate)
