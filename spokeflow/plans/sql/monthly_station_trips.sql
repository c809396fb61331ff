-- uses: counted_trips
WITH departures AS (
    SELECT start_key AS station, date_trunc('month', start_date)::DATE AS month_start, startdate
    FROM counted_trips WHERE start_date >= '2020-01-01' AND start_date < '2023-07-01'
)
SELECT station, month_start, count(startdate) AS trips, trips / nullif(count(DISTINCT startdate), 0) AS mean_hourly
FROM (SELECT station, (DATE '2020-01-01' + to_months(unnest(range(42))::INT))::DATE AS month_start
      FROM (SELECT DISTINCT station FROM departures))
LEFT JOIN departures USING (station, month_start) GROUP BY station, month_start
