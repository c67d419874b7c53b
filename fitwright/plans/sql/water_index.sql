-- The water index of each optical pixel, raw and scaled per scene.
WITH bands AS (
    SELECT scene_id, y, x, max(reflectance::DOUBLE) FILTER (band = 2) AS green,
           max(reflectance::DOUBLE) FILTER (band = 4) AS nir
    FROM optical_pixels GROUP BY ALL
), raw AS (
    SELECT scene_id, y, x, CASE WHEN green + nir = 0 THEN 0 ELSE (green - nir) / (green + nir) END AS ndwi FROM bands
)
SELECT *, (ndwi - min(ndwi) OVER scene) / coalesce(nullif(max(ndwi) OVER scene - min(ndwi) OVER scene, 0), 1)
              AS ndwi_scaled
FROM raw
WINDOW scene AS (PARTITION BY scene_id)
