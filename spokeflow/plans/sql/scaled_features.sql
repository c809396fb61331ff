-- uses: build_raw_features, place_zones
-- Past and future hours, each scaled once by the range of the history and once by that of the training hours.
WITH raw AS (
    SELECT 'past' AS source, * EXCLUDE (event_start_date, event_end_date) FROM build_raw_features
    UNION ALL BY NAME
    SELECT 'future' AS source, * FROM future_covariates WHERE startdate IS NOT NULL
), weather AS (
    SELECT source, startdate, measure, if(source = 'future' AND (given IS NULL OR isnan(given)), 0, given) AS amount
    FROM raw UNPIVOT INCLUDE NULLS (
        given FOR measure IN (temperature, rainfall, snowfall, cloudcover, wind_speed, wind_direction))
), commonest AS (
    SELECT source, startdate, measure, amount FROM weather GROUP BY source, startdate, measure, amount
    QUALIFY row_number() OVER (PARTITION BY source, startdate, measure ORDER BY count(amount) DESC, amount) = 1
), fitted AS (
    SELECT *, unnest(['history', 'train']) AS fitted_on,
           if(source = 'past' AND unnest([startdate <= '2023-06-19', startdate < '2022-01-02']), amount, NULL) AS seen
    FROM commonest
), scaled AS (
    SELECT source, startdate, fitted_on, measure,
           (amount - min(seen) OVER fit) / coalesce(nullif(max(seen) OVER fit - min(seen) OVER fit, 0), 1) AS amount
    FROM fitted WINDOW fit AS (PARTITION BY fitted_on, measure)
), tallies AS (
    SELECT source, startdate, max(new_line IS TRUE)::INT AS new_line, max(lockdown IS TRUE)::INT AS lockdown,
           (count(strike) > 0)::INT AS strike, (count(school_holidays) > 0)::INT AS school_holidays,
           max((daytime = 'daytime') IS TRUE)::INT AS daytime, sum(COLUMNS('zone_.*'))::BIGINT,
           count(event_latitude) AS event
    FROM raw JOIN place_zones ON place IS NOT DISTINCT FROM [event_latitude, event_longitude] GROUP BY source, startdate
)
SELECT *, year(startdate)::INT AS year, month(startdate)::INT AS month, day(startdate)::INT AS day,
       hour(startdate)::INT AS hour, isodow(startdate)::INT - 1 AS weekday
FROM tallies JOIN (
    FROM scaled PIVOT (max(amount) FOR measure IN (
        'temperature', 'rainfall', 'snowfall', 'cloudcover', 'wind_speed', 'wind_direction'))
) USING (source, startdate)
