-- uses: requests
SELECT to_timestamp(epoch_us(received_at) // 3600000000 * 3600) AS hour_start, kind,
       count(*) AS n_requests, max(runoff) AS max_runoff
FROM requests GROUP BY ALL
