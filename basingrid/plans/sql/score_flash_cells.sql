-- uses: flash_scores
SELECT huc, pos, chance AS probability, says_wet::INT AS prediction FROM flash_scores
WHERE level = 4
