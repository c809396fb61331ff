-- uses: counted_trips
WITH hourly AS (
    SELECT start_key AS station, startdate, count(*) AS nooftrips,
           if(row_number() OVER (PARTITION BY start_key ORDER BY startdate)
              <= (9 * count(*) OVER (PARTITION BY start_key) + 9) // 10, 'train', 'test') AS split
    FROM counted_trips GROUP BY start_key, startdate
), fitted AS (
    SELECT station, median(nooftrips) AS center,
           coalesce(nullif(quantile_cont(nooftrips, 0.75) - quantile_cont(nooftrips, 0.25), 0), 1) AS spread
    FROM hourly WHERE split = 'train' GROUP BY station
)
SELECT *, (nooftrips - center) / spread AS scaled FROM hourly JOIN fitted USING (station)
