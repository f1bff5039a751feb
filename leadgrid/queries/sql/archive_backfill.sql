-- uses: scan_landed_files
SELECT DISTINCT ON (place_id)
    place_id, file_key, doc_index, landed_at AS ingested_at, name, address, phone, rating, review_count, business_status
FROM scan_landed_files
WHERE place_id IS NOT NULL
ORDER BY place_id, landed_at DESC, file_key DESC, doc_index DESC
