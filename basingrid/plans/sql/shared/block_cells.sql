SELECT *, row_off + p // width AS cell_row, col_off + p % width AS cell_col,
       coalesce(isfinite(z) AND z <> -9999 AND q IS DISTINCT FROM 0, false) AS is_ground
FROM (SELECT huc, row_off, col_off, width, west, north, cell_size,
    unnest(range(height * width)) AS p,
             unnest(elevation)::DOUBLE AS z, unnest(quality) AS q, unnest(land_cover) AS cover
      FROM (SELECT DISTINCT ON (huc, row_off, col_off) * FROM dem_blocks))
