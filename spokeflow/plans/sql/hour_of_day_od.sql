-- uses: counted_trips
SELECT hour(start_date)::INT AS hour_of_day, startstation, endstation, count(*) AS nooftrips
FROM counted_trips GROUP BY ALL
