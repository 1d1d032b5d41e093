-- uses: flash_rows
SELECT COLUMNS('twi|local$'), (threshold_runoff < 4)::INT AS label FROM flash_rows WHERE is_usable
