-- uses: layer_counts, array_faults
-- One row per put, and one per basin of the stored table.
SELECT c.change_id, c.huc, max(n_cells) AS n_data,
       CASE WHEN max(n_faults) > 0 THEN 'bad_array'
            WHEN max(n_missing) > 0 THEN 'missing_values'
            WHEN bool_or(is_impossible) THEN 'out_of_range'
            WHEN max(n_low + n_high) > 0 THEN 'warning' ELSE 'ok' END AS verdict
FROM layer_counts c
JOIN (SELECT change_id, huc, sum(n_null + n_wrong) AS n_faults FROM array_faults GROUP BY ALL) f
  ON f.huc = c.huc AND f.change_id IS NOT DISTINCT FROM c.change_id
WHERE kind <> 'heatmap'
GROUP BY c.change_id, c.huc
