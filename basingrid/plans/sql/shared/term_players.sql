-- uses: level_models
-- Each layer a of each term, with the term's other layers b and c; an absent one has power 0.
SELECT level, t.weight / t.spread AS slope, a,
       coalesce(others[1], 0) AS b, coalesce(others[2], 0) AS c,
       len([p FOR p IN t.places IF p = a]) AS a_power,
       len([p FOR p IN t.places IF p = others[1]]) AS b_power,
       len([p FOR p IN t.places IF p = others[2]]) AS c_power
FROM (
    SELECT *, [p FOR p IN list_distinct(t.places) IF p <> a] AS others
    FROM (SELECT *, unnest(list_distinct(t.places)) AS a
          FROM (SELECT level, unnest(terms) AS t FROM level_models))
)
