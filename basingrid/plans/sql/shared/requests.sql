WITH fields AS (
    SELECT DISTINCT request_id, received_at, caller_id, try_cast(body AS JSON) -> 'Inputs' AS j
    FROM score_requests
), typed AS (
    SELECT *, try_cast(j ->> 'runoff' AS DOUBLE) AS r,
           if(json_type(j, 'huc') = 'VARCHAR', j ->> 'huc', NULL) AS h,
           try_cast(regexp_extract(j ->> 'row', '^-?[0-9]+$') AS INT) AS i,
           try_cast(regexp_extract(j ->> 'column', '^-?[0-9]+$') AS INT) AS k,
           coalesce(isfinite(r), false) AND h IS NOT NULL AND i IS NOT NULL AND k IS NOT NULL AS ok
    FROM fields
)
SELECT request_id, received_at, caller_id,
       CASE WHEN NOT ok THEN 'malformed' WHEN h = '' THEN 'basins' WHEN i < 0 THEN 'rows'
            WHEN k < 0 THEN 'columns' ELSE 'score' END AS kind,
       if(ok, r, NULL) AS runoff, if(ok, h, NULL) AS huc,
       if(ok, i, NULL) AS idx_0, if(ok, k, NULL) AS idx_1
FROM typed
