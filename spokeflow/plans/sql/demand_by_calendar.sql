-- uses: city_demand_features
SELECT profile, slot, count(*) AS n_hours, avg(nooftrips) AS mean_trips,
       mean_trips - 1.96 * stddev_samp(nooftrips) / sqrt(n_hours) AS lower_bound,
       mean_trips + 1.96 * stddev_samp(nooftrips) / sqrt(n_hours) AS upper_bound
FROM (SELECT 'hour_term' AS profile, hour AS slot, nooftrips FROM city_demand_features WHERE school_holidays = 0
      UNION ALL SELECT 'hour_holiday', hour, nooftrips FROM city_demand_features WHERE school_holidays = 1
      UNION ALL SELECT 'weekday', weekday, nooftrips FROM city_demand_features)
GROUP BY profile, slot
