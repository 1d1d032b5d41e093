-- uses: verdicts
SELECT *, verdict IN ('warning', 'ok') AS accepted FROM verdicts WHERE change_id IS NOT NULL
