-- uses: edges
WITH points AS (
    SELECT DISTINCT order_id, lon, lat, srid,
           coalesce(isfinite(lon + lat) AND abs(lon) <= 180 AND abs(lat) <= 90, false)
               AS is_possible
    FROM build_orders WHERE huc IS NULL AND (lon IS NOT NULL OR lat IS NOT NULL)
), inside AS (
    SELECT order_id, huc FROM points JOIN edges ON s.y <= lat AND lat < n.y
    WHERE is_possible AND s.x + (lat - s.y) * (n.x - s.x) / (n.y - s.y) > lon
    GROUP BY ALL HAVING count(*) % 2 = 1
)
SELECT * FROM points LEFT JOIN (SELECT order_id, min(huc) AS huc FROM inside GROUP BY ALL)
    USING (order_id)
