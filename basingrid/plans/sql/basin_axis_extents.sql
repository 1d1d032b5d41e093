-- uses: axes
SELECT * FROM axes
