-- uses: stg_places
SELECT DISTINCT ON (place_id) * FROM stg_places ORDER BY place_id, ingested_at DESC NULLS FIRST, load_seq DESC
