SELECT
    CAST(geolocation_zip_code_prefix AS VARCHAR) AS geolocation_zip_code_prefix,
    TRY_CAST(geolocation_lat AS DOUBLE) AS geolocation_lat,
    TRY_CAST(geolocation_lng AS DOUBLE) AS geolocation_lng,
    CAST(geolocation_city AS VARCHAR) AS geolocation_city,
    CAST(geolocation_state AS VARCHAR) AS geolocation_state,
    TRY_CAST(updated_at AS TIMESTAMP) AS updated_at,
    timezone('UTC', TRY_CAST(_ingested_at AS TIMESTAMPTZ)) AS _ingested_at,
    CAST(_source_file AS VARCHAR) AS _source_file,
    CAST(_batch_id AS VARCHAR) AS _batch_id
FROM bronze_geolocation
