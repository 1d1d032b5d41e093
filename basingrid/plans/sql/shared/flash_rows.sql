SELECT *, list_value(*COLUMNS('twi|local$'))::DOUBLE[] AS inputs,
       len([v FOR v IN inputs IF isfinite(v)]) = 9 AS is_complete,
       is_complete AND coalesce(isfinite(threshold_runoff), false) AS is_usable,
       row_number() OVER (ORDER BY flash_cells) AS row_id
FROM flash_cells
