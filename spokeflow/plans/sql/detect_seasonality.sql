-- uses: balance_acf
SELECT station, lag_hours AS period_hours, acf,
       (acf > greatest(lag(acf) OVER own, lead(acf) OVER own, bound)) IS TRUE AS seasonal
FROM balance_acf WINDOW own AS (PARTITION BY station ORDER BY lag_hours) QUALIFY lag_hours BETWEEN 2 AND 24
