-- uses: counted_trips
SELECT startstation, endstation, sum(count(*)) OVER (PARTITION BY startstation)::BIGINT AS departures, count(*) AS trips
FROM counted_trips GROUP BY startstation, endstation QUALIFY trips * 20 >= departures
