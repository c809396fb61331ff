-- uses: history_stations, history_hours
-- Every station's gap-free balance series, with each hour's number and split.
SELECT station, startdate, coalesce(balance, 0) AS balance,
       CASE WHEN startdate < '2022-12-31' THEN 'train'
            WHEN startdate < '2023-06-15' THEN 'val' ELSE 'test' END AS split, t
FROM (SELECT unnest((FROM history_stations)) AS station, * FROM history_hours)
LEFT JOIN preprocess_net_balance USING (station, startdate)
