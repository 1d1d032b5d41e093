-- uses: ground
SELECT huc, coalesce(cover, 0) AS cover_class, count(*) AS n_cells,
       sum(cell_size * cell_size) AS map_area,
       count(*) / sum(count(*)) OVER (PARTITION BY huc) AS share, avg(z) AS mean_elevation
FROM ground GROUP BY huc, cover_class
