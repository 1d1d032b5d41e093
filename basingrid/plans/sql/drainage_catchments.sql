-- uses: ground, flow, paths
SELECT sink.huc, sink.cell_row, sink.cell_col, count(*) AS n_cells,
       max(length) AS longest_path, max(start.z - sink.z) AS relief
FROM paths JOIN ground sink USING (id) JOIN ground start ON start.id = source
WHERE sink.id NOT IN (SELECT id FROM flow) GROUP BY ALL
