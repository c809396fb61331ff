-- The six city zones in order of precedence, as boxes without their borders.
SELECT area, zone, coalesce(south::DOUBLE, '-inf') AS south, coalesce(north::DOUBLE, 'inf') AS north,
       coalesce(west::DOUBLE, '-inf') AS west, coalesce(east::DOUBLE, 'inf') AS east
FROM (VALUES ('1', 'Central', 51.501072, 51.523811, -0.182406, -0.101342),
             ('2', 'North', 51.523811, NULL, -0.182406, -0.022306),
             ('3', 'West', 51.501072, NULL, NULL, -0.182406),
             ('4', 'South_West', NULL, 51.501631, NULL, -0.101342),
             ('5', 'East', 51.523811, NULL, -0.022306, NULL),
             ('6', 'South_East', NULL, 51.523811, -0.101342, NULL)) boxes(area, zone, south, north, west, east)
