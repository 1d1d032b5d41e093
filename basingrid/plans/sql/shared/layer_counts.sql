-- uses: version_cells, layer_bounds
SELECT change_id, huc, layer, kind,
       count(*) FILTER (is_data) AS n_cells, count(*) FILTER (is_data AND v IS NULL) AS n_missing,
       count(*) FILTER (v = 0) AS n_zero, count(*) FILTER (v > 0) AS n_positive,
       count(*) FILTER (v < low) AS n_low, count(*) FILTER (v > high) AS n_high,
       kind IN ('distancestream', 'finalcontribarea') AND n_low > 0
           OR kind = 'finalelevationstream' AND n_low > 0.01 * n_cells AS is_impossible
FROM (SELECT change_id, huc, is_data, unnest(range(1, 12)) AS place,
             unnest(inputs || [heatmap_pluvial, heatmap_fluvial]) AS v FROM version_cells)
JOIN layer_bounds USING (place)
GROUP BY change_id, huc, layer, kind
