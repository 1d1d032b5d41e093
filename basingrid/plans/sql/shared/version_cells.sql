-- uses: tile_versions
WITH raw AS (
    SELECT change_id, huc, idx_0, idx_1, dims, lat, lon, crs,
           unnest(range(dims[1] * dims[2]))::INT AS local_pos,
           unnest(COLUMNS('twi|local$|heatmap|runoff')) AS "\0"
    FROM tile_versions WHERE op = 'put'
), clean AS (
    SELECT change_id, huc, idx_0, idx_1, dims, lat, lon, crs, local_pos,
           if(isfinite(COLUMNS('twi|local$|heatmap|runoff')), COLUMNS('twi|local$|heatmap|runoff'),
               NULL)
    FROM raw WHERE local_pos IS NOT NULL
)
SELECT *,
       list_value(*COLUMNS('twi|local$'))::DOUBLE[] AS inputs,
       list_count(inputs) = 9 AS is_complete,
       list_count(inputs || [heatmap_pluvial, heatmap_fluvial, threshold_runoff]) > 0 AS is_data
FROM clean
