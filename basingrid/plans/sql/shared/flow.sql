-- uses: neighbours
SELECT * FROM neighbours WHERE slope > 0
QUALIFY row_number() OVER (PARTITION BY id ORDER BY slope DESC, other) = 1
