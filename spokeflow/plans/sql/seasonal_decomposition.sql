-- uses: counted_trips
WITH departures AS (
    SELECT start_key AS station, start_date::DATE - DATE '2020-01-01' AS t, duration
    FROM counted_trips WHERE start_date::DATE BETWEEN '2020-01-01' AND '2023-06-19'
), daily AS (
    SELECT station, t, count(duration) AS trips
    FROM (SELECT station, unnest(range(1266)) AS t FROM (SELECT DISTINCT station FROM departures))
    LEFT JOIN departures USING (station, t) GROUP BY ALL
), trended AS (
    SELECT *, if(t BETWEEN 15 AND 1250,
                 (sum(trips) OVER (own ROWS BETWEEN 15 PRECEDING AND 14 FOLLOWING)
                  + sum(trips) OVER (own ROWS BETWEEN 14 PRECEDING AND 15 FOLLOWING)) / 60, NULL) AS trend
    FROM daily WINDOW own AS (PARTITION BY station ORDER BY t)
), phases AS (
    SELECT station, t % 30 AS phase,
           avg(trips - trend) - avg(avg(trips - trend)) OVER (PARTITION BY station) AS seasonal
    FROM trended GROUP BY station, phase
)
SELECT trended.station, DATE '2020-01-01' + t::INT AS trip_date, trips, trend, seasonal,
       trips - trend - seasonal AS residual
FROM trended JOIN phases ON phases.station = trended.station AND phase = t % 30
