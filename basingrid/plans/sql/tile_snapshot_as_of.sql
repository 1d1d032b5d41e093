-- uses: tile_versions
SELECT wanted, huc, idx_0, idx_1, resolved_version, version AS tile_version,
       list_avg([v FOR v IN twi[:dims[1] * dims[2]] IF isfinite(v)]) AS twi_mean
FROM tile_versions
JOIN (SELECT '6' AS wanted, 6::BIGINT AS resolved_version
      UNION ALL SELECT 'latest', coalesce(max(version), 0) FROM tile_changes)
          ON version <= resolved_version
QUALIFY row_number() OVER (PARTITION BY wanted, huc, idx_0, idx_1 ORDER BY version DESC,
    change_id DESC) = 1
    AND op = 'put'
