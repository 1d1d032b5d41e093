-- uses: riverine_rows
-- Place 0 stands for a factor of 1.
SELECT huc, pos, label, [list_product([coalesce(inputs[p],
    1) FOR p IN t]) FOR t IN triples] AS terms
FROM riverine_rows,
     (SELECT list([a, b, c] ORDER BY c, b, a) AS triples
      FROM range(9) AS x(a), range(9) AS y(b), range(1, 9) AS z(c) WHERE a <= b AND b <= c)
WHERE is_usable
