-- uses: numbered_series
WITH deviations AS (
    SELECT station, t, balance - avg(balance) OVER (PARTITION BY station) AS deviation
    FROM numbered_series WHERE split = 'train'
), listed AS (
    SELECT station, list(deviation ORDER BY t) AS d FROM deviations GROUP BY station
), measured AS (
    SELECT station, lag_hours,
           list_dot_product(d[lag_hours + 1:], d[:len(d) - lag_hours]) / nullif(list_dot_product(d, d), 0) AS acf
    FROM (SELECT *, unnest(range(1, 51))::INT AS lag_hours FROM listed)
)
SELECT *, 1.96 * sqrt((1 + 2 * (sum(acf ** 2) OVER so_far - acf ** 2)) / 26280) AS bound
FROM measured WINDOW so_far AS (PARTITION BY station ORDER BY lag_hours)
