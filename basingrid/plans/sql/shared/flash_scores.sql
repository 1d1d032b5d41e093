-- uses: flash_version_scores, level_models
SELECT * FROM flash_version_scores SEMI JOIN level_models USING (level, version)
