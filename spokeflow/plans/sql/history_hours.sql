-- Every hour of the default period, numbered from 0.
SELECT TIMESTAMP '2020-01-01' + to_hours(t) AS startdate, t FROM range(30361) hours(t)
