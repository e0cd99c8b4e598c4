SELECT prefix, avg(lat) AS lat, avg(lng) AS lng
FROM (
    SELECT DISTINCT geolocation_zip_code_prefix AS prefix, geolocation_lat AS lat,
           geolocation_lng AS lng
    FROM stg_geolocation
)
WHERE prefix IS NOT NULL AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
GROUP BY ALL
