SELECT huc, srid, n_orders,
       CASE WHEN NOT regexp_full_match(huc, '[0-9]{12}') THEN 'bad_code'
            WHEN b.huc IS NULL THEN 'unknown_basin' WHEN coalesce(len(b.rings),
                0) = 0 THEN 'no_boundary'
            WHEN srid NOT IN ('4326', '3857') THEN 'bad_srid' ELSE 'exported' END AS status,
       if(status = 'exported', [[
           if(srid = '4326', [p.x, p.y],
               [6378137 * radians(p.x), 6378137 * ln(tan(pi() / 4 + radians(p.y) / 2))])
           FOR p IN ring] FOR ring IN b.rings], NULL) AS rings
FROM (SELECT huc, coalesce(srid, '4326') AS srid, count(DISTINCT order_id) AS n_orders
      FROM build_orders WHERE huc IS NOT NULL AND lon IS NULL AND lat IS NULL GROUP BY ALL)
LEFT JOIN basins b USING (huc)
