-- uses: flash_scores
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY level ORDER BY chance)
              + (count(*) OVER (PARTITION BY level, chance) - 1) / 2 AS mid_rank,
           avg(is_wet::INT) OVER from_top AS p,
           sum(is_wet::INT) OVER from_top / sum(is_wet::INT) OVER (PARTITION BY level) AS r
    FROM flash_scores WHERE is_usable WINDOW from_top AS (PARTITION BY level ORDER BY chance DESC)
), trapezoids AS (
    SELECT level, (r - lag(r, 1, 0) OVER w) * (p + coalesce(lag(p) OVER w, p)) / 2 AS area
    FROM (SELECT DISTINCT level, chance, p, r FROM ranked)
    WINDOW w AS (PARTITION BY level ORDER BY chance DESC)
), counts AS (
    SELECT level, count(*) FILTER (says_wet AND is_wet) AS tp,
           count(*) FILTER (says_wet AND NOT is_wet) AS fp,
           count(*) FILTER (NOT says_wet AND NOT is_wet) AS tn,
           count(*) FILTER (NOT says_wet AND is_wet) AS fn,
           avg(mid_rank) FILTER (is_wet) AS wet_rank
    FROM ranked GROUP BY level
)
SELECT level, tp, fp, tn, fn, tp / nullif(tp + fn, 0) AS recall, fn / nullif(tp + fn, 0) AS fnr,
       fp / nullif(fp + tn, 0) AS fpr, tn / nullif(fp + tn, 0) AS tnr,
       tp / nullif(tp + fp, 0) AS precision, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
       (wet_rank - (tp + fn + 1) / 2) / nullif(fp + tn, 0) AS roc_auc,
       if(roc_auc IS NULL, NULL, area) AS pr_auc
FROM counts JOIN (SELECT level, sum(area) AS area FROM trapezoids GROUP BY level) USING (level)
