-- uses: cell_scores, layer_names, term_players
WITH scored AS (
    FROM cell_scores WHERE level = 4 AND chance IS NOT NULL AND is_wet IS NOT NULL
), background AS (
    SELECT list(mean ORDER BY place) AS means
    FROM (SELECT place, avg(inputs[place]) AS mean FROM scored, layer_names GROUP BY place)
), misses AS (
    SELECT *, if(is_wet, 1, -1) AS sign,
           row_number() OVER (PARTITION BY is_wet ORDER BY sign * margin, huc, idx_0, idx_1,
               local_pos) AS miss_rank
    FROM scored WHERE is_wet <> says_wet QUALIFY miss_rank <= 100
), shares AS (
    SELECT *, if(a = place, slope * (inputs[a] ^ a_power - means[a] ^ a_power), 0) AS change,
           coalesce(inputs[b] ^ b_power, 1) AS b_in, coalesce(means[b] ^ b_power, 1) AS b_out,
           coalesce(inputs[c] ^ c_power, 1) AS c_in, coalesce(means[c] ^ c_power, 1) AS c_out
    FROM misses JOIN term_players USING (level), background, layer_names
)
SELECT if(sign = 1, 'missed_flood', 'false_alarm') AS mistake, miss_rank::INT AS miss_rank,
       huc, idx_0, idx_1, local_pos, margin, layer AS feature,
       sum(change * (2 * b_in * c_in + b_in * c_out + b_out * c_in + 2 * b_out * c_out) / 6) AS phi
FROM shares GROUP BY sign, miss_rank, huc, idx_0, idx_1, local_pos, margin, layer, place
QUALIFY row_number() OVER (PARTITION BY sign, miss_rank ORDER BY sign * phi, place) = 1
