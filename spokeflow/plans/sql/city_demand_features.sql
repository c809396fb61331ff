-- uses: counted_trips, encode_hourly_features
SELECT startdate, nooftrips, temperature, rainfall, snowfall, cloudcover, wind_speed, wind_direction,
       isodow(startdate)::INT - 1 AS weekday, strike, school_holidays, hour(startdate)::INT AS hour,
       day(startdate)::INT AS day, month(startdate)::INT AS month
FROM (SELECT startdate, count(*) AS nooftrips FROM counted_trips GROUP BY ALL)
LEFT JOIN encode_hourly_features USING (startdate)
