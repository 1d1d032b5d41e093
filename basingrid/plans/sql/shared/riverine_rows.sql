SELECT huc, pos, since_version, (label = '1')::INT AS label,
       list_value(*COLUMNS('twi|local$'))::DOUBLE[] AS inputs,
       len([v FOR v IN inputs IF isfinite(v)]) = 8
           AND riverine_cells.label IN ('0', '1') AS is_usable
FROM riverine_cells
