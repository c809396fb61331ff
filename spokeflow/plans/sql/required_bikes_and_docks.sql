-- uses: numbered_series
SELECT station, startdate::DATE AS trip_date, -least(min(running), 0)::BIGINT AS bikes_needed,
       greatest(max(running), 0)::BIGINT AS docks_needed, sum(balance)::BIGINT AS net_change
FROM (SELECT *, sum(balance) OVER (PARTITION BY station, startdate::DATE ORDER BY t) AS running FROM numbered_series)
GROUP BY ALL
