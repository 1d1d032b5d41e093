SELECT huc, if(a.y < b.y, a, b) AS s, if(a.y < b.y, b, a) AS n
FROM (SELECT huc, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
      FROM (SELECT huc, unnest(rings) AS ring FROM basins))
