-- The features and label of each labelled pixel of a valid scene.
-- uses: pixel_features, scene_statuses
SELECT pixel_features.*, flooded AS label
FROM pixel_features
JOIN (SELECT DISTINCT * FROM mask_pixels WHERE flooded IN (0, 1)) USING (scene_id, y, x)
WHERE scene_id IN (SELECT scene_id FROM scene_statuses WHERE status = 'ok')
