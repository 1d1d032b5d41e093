-- uses: sites
SELECT DISTINCT order_id, placed_at, coalesce(overwrite, false) AS overwrite,
       coalesce(s.huc, o.huc) AS huc
FROM build_orders o LEFT JOIN sites s USING (order_id)
WHERE s.huc IS NOT NULL OR o.lon IS NULL AND o.lat IS NULL AND o.huc IN (SELECT huc FROM basins)
