-- uses: counted_trips
WITH cells AS (
    SELECT startstation, endstation, startdate, count(*) AS nooftrips FROM counted_trips
    WHERE endstation NOT IN ('Workshop Tarnlode', 'Workshop Oxmerrow') GROUP BY ALL
), codes AS (
    SELECT name, row_number() OVER (ORDER BY name) - 1 AS code
    FROM (SELECT startstation AS name FROM cells UNION SELECT endstation FROM cells)
)
SELECT starts.code AS so_code, ends.code AS sd_code, dense_rank() OVER (ORDER BY startdate) - 1 AS date_code, cells.*
FROM cells JOIN codes starts ON starts.name = startstation JOIN codes ends ON ends.name = endstation
