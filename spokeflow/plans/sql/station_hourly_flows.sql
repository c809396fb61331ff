-- uses: counted_trips
SELECT startdate, station, -count(*) FILTER (change < 0) AS outflow, count(*) FILTER (change > 0) AS inflow,
       sum(change)::BIGINT AS balance
FROM (SELECT startdate, unnest([start_key, end_key]) AS station, unnest([-1, 1]) AS change FROM counted_trips)
GROUP BY ALL
