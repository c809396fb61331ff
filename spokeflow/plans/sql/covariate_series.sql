-- uses: history_hours, encode_hourly_features
SELECT startdate, coalesce(COLUMNS(* EXCLUDE (startdate, t, year, month, day, hour, weekday)), 0)
FROM history_hours LEFT JOIN encode_hourly_features USING (startdate)
