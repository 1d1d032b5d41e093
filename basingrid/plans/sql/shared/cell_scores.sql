-- uses: version_scores
SELECT * FROM version_scores WHERE change_id IS NULL
