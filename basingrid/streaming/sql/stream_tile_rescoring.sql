-- uses: latest_tiles, version_scores
SELECT huc, idx_0, idx_1, version, count(chance) AS n_scored,
       count(*) FILTER (says_wet) AS n_flooded, avg(chance) AS mean_probability
FROM latest_tiles t JOIN version_scores s USING (huc, idx_0, idx_1)
WHERE level = 4 AND t.change_id IS NOT DISTINCT FROM s.change_id GROUP BY ALL
