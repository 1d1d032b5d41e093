SELECT DISTINCT ON (huc, row_off, col_off)
       huc, row_off, col_off, len([q FOR q IN quality IF q = 0])::INT AS n_masked,
       [if(quality[i] = 0 OR NOT isfinite(z), NULL, z) FOR z, i IN elevation] AS elevation,
       [if(quality[i] = 0, NULL, cover) FOR cover, i IN land_cover] AS land_cover
FROM dem_blocks
