SELECT load_seq, raw_data, ingested_at, try_cast(raw_data AS JSON) AS doc FROM raw_places
