-- uses: numbered_series
WITH forecasts AS (
    SELECT station, balance,
           lag(balance, 3) OVER own::DOUBLE AS naive_1,
           lag(balance, 24) OVER own::DOUBLE AS naive_24,
           avg(balance) OVER (same_hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hour_mean
    FROM numbered_series
    WINDOW own AS (PARTITION BY station ORDER BY t), same_hour AS (PARTITION BY station, t % 24 ORDER BY t)
    QUALIFY t + 1 - 3 BETWEEN 18217 AND 30358
)
SELECT station, model, count(*) AS n_forecasts, avg(abs(balance - forecast)) AS mae,
       sqrt(avg((balance - forecast) ** 2)) AS rmse
FROM forecasts UNPIVOT (forecast FOR model IN (naive_1, naive_24, hour_mean))
GROUP BY ALL
