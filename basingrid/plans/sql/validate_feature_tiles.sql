-- uses: layer_counts
SELECT huc, layer, n_cells, n_missing, n_zero, n_low, n_high,
       CASE WHEN kind = 'heatmap' THEN if(n_low + n_high > 0 OR n_positive = 0, 'warning', 'ok')
            WHEN n_missing > 0 OR is_impossible THEN 'error'
            WHEN n_low + n_high > 0 OR n_zero > n_cells / 2 THEN 'warning' ELSE 'ok' END AS severity
FROM layer_counts WHERE change_id IS NULL
