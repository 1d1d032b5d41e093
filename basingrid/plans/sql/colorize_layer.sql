-- uses: cells
SELECT *, if(shade IS NULL, 0, least(floor(256 * shade), 255))::INT AS red, red AS green,
       if(shade IS NULL, 0, 255 - red) AS blue, if(shade IS NULL, 0, 255) AS alpha
FROM (SELECT huc, idx_0, idx_1, local_pos,
             (inputs[1] - min(inputs[1]) OVER basin)
             / nullif(max(inputs[1]) OVER basin - min(inputs[1]) OVER basin, 0) AS shade
      FROM cells WHERE twi IS NOT NULL WINDOW basin AS (PARTITION BY huc))
