-- Per scene, how well 'green exceeds near infrared' matches the mask.
WITH pixels AS (
    SELECT scene_id, y, x, max(reflectance) FILTER (band = 2) > max(reflectance) FILTER (band = 4) AS wet
    FROM optical_pixels GROUP BY ALL
)
SELECT scene_id, count(*) FILTER (wet AND flooded = 1) AS tp, count(*) FILTER (wet AND flooded = 0) AS fp,
       count(*) FILTER (NOT wet AND flooded = 1) AS fn, count(*) FILTER (NOT wet AND flooded = 0) AS tn,
       (tp + tn) / count(*) AS accuracy, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1, tp / nullif(tp + fp + fn, 0) AS iou
FROM pixels JOIN (SELECT DISTINCT * FROM mask_pixels WHERE flooded IN (0, 1)) USING (scene_id, y, x)
WHERE wet IS NOT NULL
GROUP BY scene_id
