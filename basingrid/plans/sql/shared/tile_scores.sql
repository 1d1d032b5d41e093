-- uses: cell_scores
SELECT huc, idx_0, idx_1, level, model_version, dims,
       list(chance ORDER BY local_pos) AS probability,
       list(says_wet::INT ORDER BY local_pos) AS prediction,
       count(chance) AS n_scored, count(*) FILTER (says_wet) AS n_flooded
FROM cell_scores GROUP BY ALL
