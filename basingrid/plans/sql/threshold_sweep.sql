-- uses: flash_scores
SELECT *, row_number() OVER (PARTITION BY level ORDER BY f1 DESC NULLS LAST, "percent") = 1
    AS is_best
FROM (SELECT level, k::INT AS "percent",
             count(*) FILTER (chance > k / 100 AND is_wet) AS tp,
             count(*) FILTER (chance > k / 100 AND NOT is_wet) AS fp,
             count(*) FILTER (chance <= k / 100 AND NOT is_wet) AS tn,
             count(*) FILTER (chance <= k / 100 AND is_wet) AS fn,
             2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
      FROM flash_scores, range(1, 100) AS percents(k) WHERE is_usable GROUP BY level, k)
