-- uses: archive_backfill
SELECT place_id, file_key, doc_index, ingested_at AS landed_at, name, phone, rating, review_count, business_status, documents
FROM archive_backfill JOIN (SELECT place_id, count(*) AS documents FROM scan_landed_files GROUP BY place_id) USING (place_id)
