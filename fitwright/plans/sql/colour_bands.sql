-- The three colour bands of each pixel, side by side.
SELECT scene_id, y, x, max(reflectance::DOUBLE) FILTER (band = 1) AS band1,
       max(reflectance::DOUBLE) FILTER (band = 2) AS band2, max(reflectance::DOUBLE) FILTER (band = 3) AS band3
FROM optical_pixels
WHERE band BETWEEN 1 AND 3
GROUP BY ALL
