SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city,
       geolocation_state, updated_at, _ingested_at, _source_file, _batch_id
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY geolocation_zip_code_prefix
        ORDER BY updated_at DESC NULLS LAST, _ingested_at DESC NULLS LAST,
                 geolocation_lat DESC NULLS LAST, geolocation_lng DESC NULLS LAST,
                 geolocation_city DESC NULLS LAST, geolocation_state DESC NULLS LAST,
                 _source_file DESC NULLS LAST, _batch_id DESC NULLS LAST
    ) AS rn
    FROM (
        SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng,
               lower(trim(geolocation_city, ' ')) AS geolocation_city,
               upper(trim(geolocation_state, ' ')) AS geolocation_state,
               updated_at, _ingested_at, _source_file, _batch_id
        FROM stg_geolocation
        WHERE geolocation_zip_code_prefix IS NOT NULL
    ) c
) r
WHERE rn = 1
