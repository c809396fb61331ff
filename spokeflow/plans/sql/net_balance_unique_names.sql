-- uses: counted_trips
SELECT startdate, station, sum(change)::BIGINT AS balance FROM (
    SELECT * FROM (
        SELECT startdate, unnest([start_key, end_key]) AS station, unnest([startstation, endstation]) AS name,
               unnest([-1, 1]) AS change
        FROM counted_trips WHERE in_history)
    QUALIFY min(name) OVER (PARTITION BY station, change) = max(name) OVER (PARTITION BY station, change))
GROUP BY ALL
