-- uses: cell_scores
SELECT huc, count(*) FILTER (says_wet AND is_wet) AS tp,
       count(*) FILTER (says_wet AND NOT is_wet) AS fp,
       count(*) FILTER (NOT says_wet AND NOT is_wet) AS tn,
       count(*) FILTER (NOT says_wet AND is_wet) AS fn,
       tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM cell_scores WHERE level = 4 AND chance IS NOT NULL AND is_wet IS NOT NULL GROUP BY huc
