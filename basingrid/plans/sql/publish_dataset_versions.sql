-- uses: flash_rows, riverine_rows
WITH records AS (
    SELECT 'flash' AS flood_type, huc, since_version, is_usable FROM flash_rows
    UNION ALL SELECT 'riverine', huc, since_version, is_usable FROM riverine_rows
)
SELECT flood_type || '_data' AS dataset, version, flood_type,
       version = max(version) OVER (PARTITION BY flood_type) AS is_latest,
       count(*) AS n_records, count(*) FILTER (is_usable) AS n_usable,
       count(DISTINCT huc) AS n_basins
FROM records JOIN (SELECT DISTINCT flood_type, since_version AS version FROM records)
    USING (flood_type)
WHERE since_version <= version GROUP BY flood_type, version
