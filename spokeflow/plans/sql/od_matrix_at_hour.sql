-- uses: coded_od_cube
SELECT startdate, so_code, startstation, list(sd_code ORDER BY sd_code) AS sd_codes,
       list(nooftrips ORDER BY sd_code) AS trips, sum(nooftrips)::BIGINT AS row_total,
       sum(sum(nooftrips)) OVER ()::BIGINT AS plane_total
FROM coded_od_cube
WHERE startdate = (SELECT startdate FROM coded_od_cube GROUP BY startdate ORDER BY count(*) DESC, startdate LIMIT 1)
GROUP BY startdate, so_code, startstation
