-- uses: ground, flow
-- Every cell with every cell on its flow path, walked one step at a time.
WITH RECURSIVE walk AS (
    SELECT id AS source, id, 0::DOUBLE AS length FROM ground
    UNION ALL
    SELECT source, other, length + step FROM walk JOIN flow USING (id)
)
FROM walk
