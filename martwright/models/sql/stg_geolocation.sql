SELECT * REPLACE (
    TRY_CAST(geolocation_lat AS DOUBLE) AS geolocation_lat,
    TRY_CAST(geolocation_lng AS DOUBLE) AS geolocation_lng)
FROM raw_geolocation
