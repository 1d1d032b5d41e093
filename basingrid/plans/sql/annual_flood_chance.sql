-- uses: cell_scores, curve_values
SELECT c.huc, idx_0, idx_1, local_pos, onset_level,
       if(exceedance < 1e-9, 0, exceedance) AS annual_chance,
       coalesce(last_dry < onset_level, true) AS consistent
FROM (SELECT huc, idx_0, idx_1, local_pos, min(level) FILTER (says_wet) AS onset_level,
             max(level) FILTER (NOT says_wet) AS last_dry
      FROM cell_scores WHERE chance IS NOT NULL GROUP BY ALL) c
LEFT JOIN curve_values k ON k.huc = c.huc AND v = onset_level
