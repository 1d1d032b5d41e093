-- uses: sites
SELECT order_id, coalesce(srid, '4326') AS srid,
       if(srid = '3857', round(6378137 * radians(lon), 3), lon) AS x,
       if(srid = '3857', round(6378137 * ln(tan(pi() / 4 + radians(lat) / 2)), 3), lat) AS y
FROM sites WHERE is_possible AND (srid IS NULL OR srid = '4326' OR srid = '3857' AND abs(lat) < 90)
