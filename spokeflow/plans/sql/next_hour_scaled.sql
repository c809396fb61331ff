-- uses: numbered_series
SELECT station, startdate, balance, next_balance,
       (balance - min(balance) OVER own) / greatest(max(balance) OVER own - min(balance) OVER own, 1) AS x_scaled,
       (next_balance - min(next_balance) OVER own)
           / greatest(max(next_balance) OVER own - min(next_balance) OVER own, 1) AS y_scaled,
       if(t < 21252, 'train', 'test') AS split
FROM (SELECT *, lead(balance) OVER (PARTITION BY station ORDER BY t) AS next_balance FROM numbered_series)
WHERE next_balance IS NOT NULL WINDOW own AS (PARTITION BY station)
