-- uses: flash_attributions, flash_scores
SELECT huc, pos, margin, base_margin, list(phi ORDER BY place) AS phi
FROM flash_attributions JOIN flash_scores USING (row_id, level)
JOIN (SELECT level, intercept + list_sum([
          t.weight * (list_product(list_select(means, t.places)) - t.center)
              / t.spread FOR t IN terms
      ]) AS base_margin FROM level_models, flash_means) USING (level)
WHERE level = 4 GROUP BY row_id, huc, pos, margin, base_margin
