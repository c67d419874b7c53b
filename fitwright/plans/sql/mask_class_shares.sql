-- The count and share of each mask value per scene.
SELECT scene_id, flooded AS label, count(*) AS pixels, count(*) / sum(count(*)) OVER scene AS share,
       (count(*) OVER scene)::INT AS classes
FROM (SELECT DISTINCT * FROM mask_pixels WHERE flooded IS NOT NULL)
GROUP BY scene_id, flooded
WINDOW scene AS (PARTITION BY scene_id)
