-- uses: counted_trips
SELECT start_date AS startdate, startstation, endstation, count(*) AS nooftrips FROM counted_trips
WHERE start_date >= '2022-06-21' AND start_date < '2022-09-24' AND duration < 3600 GROUP BY 1, 2, 3
