-- uses: numbered_series, bank_holidays
SELECT station, startdate, balance, day(startdate)::INT AS day,
       (startdate::DATE IN (SELECT holiday_date FROM bank_holidays))::INT AS holiday
FROM numbered_series
