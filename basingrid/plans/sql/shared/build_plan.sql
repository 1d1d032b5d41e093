-- uses: resolved_orders
SELECT huc, count(*) AS n_orders, bool_or(overwrite) AS overwrite,
       CASE WHEN huc IN (SELECT huc FROM terrain_tiles) AND NOT bool_or(overwrite) THEN 'skip'
            WHEN huc NOT IN (SELECT huc FROM dem_blocks) THEN 'no_elevation'
            WHEN huc IN (SELECT huc FROM terrain_tiles) THEN 'rebuild' ELSE 'build' END AS action
FROM resolved_orders GROUP BY huc
