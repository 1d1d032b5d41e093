-- uses: requests, tile_answers, axes
SELECT request_id,
       CASE WHEN status IN ('no_model', 'no_tile') THEN status
            WHEN kind IN ('rows', 'columns') AND choices IS NULL THEN 'no_basin'
                ELSE kind END AS answer,
       if(kind = 'basins', (SELECT count(*) FROM terrain_tiles WHERE idx_0 = 0 AND idx_1 = 0),
           len(choices)) AS n_choices,
       choices, if(choices IS NULL, NULL, [low, high]) AS extent, n_cells, crs, dims, probability,
       prediction
FROM requests r LEFT JOIN tile_answers USING (request_id) LEFT JOIN axes a ON a.huc = r.huc
    AND axis = kind
