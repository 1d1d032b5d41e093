-- uses: ground, flow, paths
SELECT *, ln(accumulation * cell_size / slope) AS twi
FROM ground JOIN (SELECT id, count(*) AS accumulation FROM paths GROUP BY id) USING (id)
LEFT JOIN flow USING (id)
