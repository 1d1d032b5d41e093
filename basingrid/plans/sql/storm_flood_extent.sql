-- uses: cell_scores
SELECT DISTINCT storm_id, huc, level, n_scored, n_flooded, expected_flooded
FROM storm_runoffs
JOIN (SELECT huc, level, count(chance) AS n_scored, count(*) FILTER (says_wet) AS n_flooded,
             sum(chance) AS expected_flooded FROM cell_scores GROUP BY ALL) USING (huc)
WHERE isfinite(runoff) AND level = round_even(runoff, 0) AND n_scored > 0
