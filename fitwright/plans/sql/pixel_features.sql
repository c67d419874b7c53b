-- The five scaled features of each pixel that has them all.
-- uses: filtered_radar, water_index, scaled_colours
SELECT scene_id, y, x, radar, ndwi_scaled AS ndwi, band1, band2, band3
FROM (
    SELECT scene_id, y, x,
           (filtered - min(filtered) OVER scene)
               / coalesce(nullif(max(filtered) OVER scene - min(filtered) OVER scene, 0), 1) AS radar
    FROM filtered_radar
    WINDOW scene AS (PARTITION BY scene_id)
)
JOIN water_index USING (scene_id, y, x)
JOIN scaled_colours USING (scene_id, y, x)
WHERE radar + ndwi_scaled + band1 + band2 + band3 IS NOT NULL
