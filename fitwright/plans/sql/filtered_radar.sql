-- The median of the finite backscatter around each radar pixel.
WITH pixels AS (
    SELECT DISTINCT scene_id, y, x, CASE WHEN isfinite(backscatter) THEN backscatter END AS value FROM radar_pixels
), windows AS (
    SELECT *, unnest(range(9)) AS slot FROM pixels
)
SELECT own.scene_id, own.y, own.x, median(near.value) FILTER (own.value IS NOT NULL) AS filtered
FROM windows AS own
JOIN pixels AS near ON near.scene_id = own.scene_id AND near.y = own.y + slot // 3 - 1 AND near.x = own.x + slot % 3 - 1
GROUP BY ALL
