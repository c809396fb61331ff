-- uses: history_stations, scaled_features
SELECT station,
       CASE WHEN startdate < '2022-01-02' THEN 'train'
            WHEN startdate < '2022-07-02' THEN 'val' ELSE 'test' END AS split,
       startdate, coalesce(COLUMNS(* EXCLUDE (station, startdate, source, fitted_on)), 0)
FROM (SELECT unnest((FROM history_stations)) AS station, * FROM scaled_features
      WHERE source = 'past' AND fitted_on = 'train' AND startdate < '2023-01-02')
LEFT JOIN preprocess_net_balance USING (station, startdate)
