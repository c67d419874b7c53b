-- The colour bands, scaled together per scene.
-- uses: colour_bands
SELECT scene_id, y, x, (band1 - low) / span AS band1, (band2 - low) / span AS band2, (band3 - low) / span AS band3
FROM colour_bands
JOIN (
    SELECT scene_id, min(reflectance::DOUBLE) AS low, coalesce(nullif(max(reflectance) - low, 0), 1) AS span
    FROM optical_pixels WHERE band BETWEEN 1 AND 3 GROUP BY scene_id
) USING (scene_id)
