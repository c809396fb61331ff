-- uses: numbered_series
SELECT station, startdate, balance, balance - lag(balance) OVER recent AS difference,
       list_resize(list_reverse(list(balance) OVER recent)[2:], 7) AS lags
FROM numbered_series WINDOW recent AS (PARTITION BY station ORDER BY t ROWS 7 PRECEDING)
