WITH cells AS (
    SELECT column_name, number
    FROM (SELECT rental_id, duration::BIGINT AS duration, bike_id, end_station_id, start_station_id FROM rentals)
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (rental_id, duration, bike_id, end_station_id, start_station_id))
    UNION ALL BY NAME
    SELECT column_name, moment FROM rentals UNPIVOT INCLUDE NULLS (moment FOR column_name IN (end_date, start_date))
    UNION ALL BY NAME
    SELECT column_name, name FROM rentals
    UNPIVOT INCLUDE NULLS (name FOR column_name IN (end_station_name, start_station_name))
), commonest AS (
    SELECT column_name, name AS top_value, count(*) AS top_count FROM cells WHERE name IS NOT NULL
    GROUP BY column_name, name QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, name) = 1
)
SELECT column_name,
       count(*) - count(number) - count(moment) - count(name) AS n_null,
       count(number) + count(moment) + count(name) AS n_present,
       count(DISTINCT number) + count(DISTINCT moment) + count(DISTINCT name) AS n_distinct,
       avg(number) AS mean, stddev_samp(number) AS std, min(number)::DOUBLE AS min_value,
       quantile_cont(number::DOUBLE, 0.25) AS q25, quantile_cont(number::DOUBLE, 0.5) AS q50,
       quantile_cont(number::DOUBLE, 0.75) AS q75, max(number)::DOUBLE AS max_value,
       min(moment) AS earliest, max(moment) AS latest, top_value, top_count
FROM cells LEFT JOIN commonest USING (column_name) GROUP BY ALL
