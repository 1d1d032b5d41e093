-- uses: cells, verdicts, origins
SELECT huc, idx_0, idx_1,
       CASE WHEN row0 IS NULL THEN 'no_origin' WHEN verdict IN ('ok', 'warning') THEN 'published'
            ELSE verdict END AS status,
       dims, crs, count(*) FILTER (is_data) AS n_data, avg(twi) AS twi_mean
FROM cells JOIN verdicts USING (huc) LEFT JOIN origins USING (huc, idx_0, idx_1)
WHERE verdicts.change_id IS NULL GROUP BY ALL
