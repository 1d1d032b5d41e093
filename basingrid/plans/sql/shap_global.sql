-- uses: flash_attributions
SELECT level, layer AS feature, avg(abs(phi)) AS importance,
       row_number() OVER (PARTITION BY level ORDER BY importance DESC, place)::INT
           AS importance_rank
FROM flash_attributions GROUP BY level, layer, place
