-- uses: valid_documents
WITH readings AS (
    SELECT unnest(document ->> '$.hourly.time[*]') AS startdate,
           unnest(document ->> '$.hourly.temperature_2m[*]') AS temperature,
           unnest(document ->> '$.hourly.rain[*]') AS rainfall,
           unnest(document ->> '$.hourly.snowfall[*]') AS snowfall,
           unnest(document ->> '$.hourly.cloudcover[*]') AS cloudcover,
           unnest(document ->> '$.hourly.windspeed_10m[*]') AS wind_speed,
           unnest(document ->> '$.hourly.winddirection_10m[*]') AS wind_direction
    FROM valid_documents WHERE feed = 'weather_hourly'
), weather AS (
    SELECT try_strptime(regexp_extract(startdate, '^\d{4}-\d\d-\d\dT\d\d:\d\d$'), '%Y-%m-%dT%H:%M') AS startdate,
           nullif(try_cast(COLUMNS(* EXCLUDE startdate) AS DOUBLE), 'NaN')
    FROM readings
), sun AS (
    SELECT try_strptime(regexp_extract(COLUMNS(*), '^\d{4}-\d\d-\d\dT\d\d:\d\d$'), '%Y-%m-%dT%H:%M')
    FROM (SELECT unnest(document ->> '$.daily.sunrise[*]') AS sunrise,
                 unnest(document ->> '$.daily.sunset[*]') AS sunset
          FROM valid_documents WHERE feed = 'sun_daily')
)
SELECT startdate, startdate::DATE AS date, * EXCLUDE startdate,
       if(sunrise <= startdate AND startdate < sunset, 'daytime', 'nighttime') AS daytime
FROM weather JOIN sun ON sunrise::DATE = startdate::DATE
