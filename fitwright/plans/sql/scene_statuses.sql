-- The size of each archived scene's layers, and whether they fit together.
SELECT * EXCLUDE (needed_bands, optical_bands), coalesce(optical_bands, 0)::INT AS optical_bands,
       CASE WHEN radar_height IS NULL OR optical_height IS NULL OR mask_height IS NULL THEN 'missing_layer'
            WHEN radar_height <> optical_height OR radar_height <> mask_height
                OR radar_width <> optical_width OR radar_width <> mask_width THEN 'size_mismatch'
            WHEN needed_bands < 4 THEN 'too_few_bands' ELSE 'ok' END AS status
FROM (SELECT scene_id, max(y) + 1 AS radar_height, max(x) + 1 AS radar_width FROM radar_pixels GROUP BY ALL)
FULL JOIN (
    SELECT scene_id, max(y) + 1 AS optical_height, max(x) + 1 AS optical_width, count(DISTINCT band) AS optical_bands,
           count(DISTINCT band) FILTER (band BETWEEN 1 AND 4) AS needed_bands
    FROM optical_pixels GROUP BY ALL
) USING (scene_id)
FULL JOIN (
    SELECT scene_id, max(y) + 1 AS mask_height, max(x) + 1 AS mask_width FROM mask_pixels GROUP BY ALL
) USING (scene_id)
