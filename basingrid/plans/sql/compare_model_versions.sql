-- uses: flash_version_scores
SELECT level, version, count(*) FILTER (says_wet AND is_wet) AS tp,
       count(*) FILTER (says_wet AND NOT is_wet) AS fp,
       count(*) FILTER (NOT says_wet AND is_wet) AS fn,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
       sum((was_right < is_right)::INT)::BIGINT AS n_fixed,
       sum((was_right > is_right)::INT)::BIGINT AS n_broken
FROM (SELECT *, says_wet = is_wet AS is_right,
             lag(is_right) OVER (PARTITION BY level, row_id ORDER BY version) AS was_right
      FROM flash_version_scores WHERE is_usable)
GROUP BY level, version
