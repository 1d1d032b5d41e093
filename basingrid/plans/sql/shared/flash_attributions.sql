-- uses: flash_rows, flash_means, term_players
WITH shares AS (
    SELECT row_id, level, a AS place, slope * (inputs[a] ^ a_power - means[a] ^ a_power) AS change,
           coalesce(inputs[b] ^ b_power, 1) AS b_in, coalesce(means[b] ^ b_power, 1) AS b_out,
           coalesce(inputs[c] ^ c_power, 1) AS c_in, coalesce(means[c] ^ c_power, 1) AS c_out
    FROM flash_rows, flash_means, term_players WHERE is_complete
)
SELECT row_id, level, layer, place,
       coalesce(sum(change * (2 * b_in * c_in + b_in * c_out + b_out * c_in + 2 * b_out * c_out)
           / 6), 0) AS phi
FROM (SELECT row_id, level, layer, place FROM flash_rows, level_models, layer_names
    WHERE is_complete)
LEFT JOIN shares USING (row_id, level, place)
GROUP BY ALL
