-- uses: city_demand_features
WITH windowed AS (
    SELECT startdate,
           if(row_number() OVER (ORDER BY startdate) <= (9 * count(*) OVER () + 9) // 10, 'train', 'test') AS split,
           list([temperature, rainfall, snowfall, cloudcover, wind_speed, wind_direction,
                 weekday, strike, school_holidays, hour, day, month])
               OVER (ORDER BY startdate ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS features,
           nooftrips AS target
    FROM city_demand_features
), quartiles AS (
    SELECT quantile_cont(target, [0.25, 0.5, 0.75]) FROM windowed WHERE split = 'train'
)
SELECT * EXCLUDE q, (target - q[2]) / coalesce(nullif(q[3] - q[1], 0), 1) AS target_scaled
FROM (SELECT *, (FROM quartiles) AS q FROM windowed)
WHERE len(features) = 24
