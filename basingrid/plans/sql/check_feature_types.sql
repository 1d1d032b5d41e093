WITH numbers AS (
    SELECT 'flash_cells' AS dataset, column_name, v FROM flash_cells
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS('twi|local$|runoff')))
    UNION ALL
    SELECT 'riverine_cells', column_name, v FROM riverine_cells
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS('twi|local$')))
)
SELECT dataset, column_name, 'float' AS expected_type, 'float' AS stored_type,
       count(*) AS n_checked,
       count(*) - count(v) AS n_null, count(*) FILTER (NOT isfinite(v)) AS n_invalid,
       if(n_invalid > 0, 'warning', 'ok') AS severity
FROM numbers GROUP BY dataset, column_name
UNION ALL
SELECT 'riverine_cells', 'label', 'int', 'string', count(*), count(*) - count(label),
       count(*) FILTER (label NOT IN ('0', '1')), 'error'
FROM riverine_cells
