-- uses: coded_od_cube
SELECT date_code, startdate, count(*) AS n_cells, sum(nooftrips)::BIGINT AS trips,
       sqrt(sum(nooftrips ** 2)) AS plane_norm,
       sqrt(sum(sum(nooftrips ** 2)) OVER ()) AS cube_norm, sqrt(sum(count(*)) OVER ()) AS presence_norm
FROM coded_od_cube GROUP BY date_code, startdate
