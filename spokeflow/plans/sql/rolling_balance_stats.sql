-- uses: numbered_series
SELECT station, startdate, balance, if(t >= 11, avg(balance) OVER recent, NULL) AS rolling_mean,
       if(t >= 11, stddev_samp(balance) OVER recent, NULL) AS rolling_std
FROM numbered_series WINDOW recent AS (PARTITION BY station ORDER BY t ROWS 11 PRECEDING)
