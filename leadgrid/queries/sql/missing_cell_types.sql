-- uses: expected_files
SELECT * EXCLUDE (landed_at) FROM expected_files WHERE landed_at IS NULL
