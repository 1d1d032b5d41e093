-- uses: array_faults
SELECT huc, count(*) AS n_tiles, bool_or(idx_0 = 0 AND idx_1 = 0) AS has_origin,
       (max(idx_0) + 1) * (max(idx_1) + 1) - count(*) AS n_absent,
       sum(n_null)::BIGINT AS n_null_arrays, sum(n_wrong)::BIGINT AS n_wrong_length,
       n_absent = 0 AND n_null_arrays = 0 AND n_wrong_length = 0 AS sound
FROM array_faults WHERE change_id IS NULL GROUP BY huc
