-- uses: designs
SELECT huc, return_period, depth FROM designs
