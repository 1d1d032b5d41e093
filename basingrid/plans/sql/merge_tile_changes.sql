-- uses: latest_tiles, version_cells
SELECT huc, idx_0, idx_1, version, t.change_id, t.dims, t.crs,
       count(*) FILTER (is_complete) AS n_complete, avg(c.twi) AS twi_mean
FROM latest_tiles t JOIN version_cells c USING (huc, idx_0, idx_1)
WHERE t.change_id IS NOT DISTINCT FROM c.change_id GROUP BY ALL
