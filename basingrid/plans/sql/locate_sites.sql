-- uses: sites
SELECT order_id,
       CASE WHEN NOT is_possible THEN 'bad_point' WHEN huc IS NULL THEN 'outside'
           ELSE 'found' END AS status, huc
FROM sites
