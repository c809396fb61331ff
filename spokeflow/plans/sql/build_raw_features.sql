-- uses: hourly_weather, event_calendar
SELECT startdate, temperature, rainfall, snowfall, cloudcover, wind_speed, wind_direction, date,
       year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day, hour(startdate)::INT AS hour,
       isodow(date)::INT - 1 AS weekday, daytime, event_calendar.*, date >= '2022-05-24' AS new_line,
       date BETWEEN '2020-03-25' AND '2020-05-28' OR date BETWEEN '2020-11-06' AND '2020-12-02'
           OR date BETWEEN '2021-01-05' AND '2021-04-12' AS lockdown,
       school_holidays, strike
FROM hourly_weather LEFT JOIN event_calendar ON event_start_date = date
LEFT JOIN school_breaks ON break_date = date LEFT JOIN strike_days ON strike_date = date
WHERE date BETWEEN '2020-01-01' AND '2023-06-19'
