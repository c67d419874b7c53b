-- The Gini gain of every observed value of every feature of the labelled points.
WITH cells AS (
    SELECT (generate_subscripts(features, 1) - 1)::INT AS feature_index, unnest(features) + 0 AS threshold, label
    FROM feature_points
    WHERE label >= 0 AND len(features) = 8 AND len(list_filter(features, lambda value: isfinite(value))) = 8
), sides AS (
    SELECT feature_index, threshold, total,
           sum(coalesce(here, 0)) OVER (PARTITION BY feature_index, label ORDER BY threshold) AS on_left
    FROM (SELECT DISTINCT feature_index, threshold FROM cells)
    JOIN (SELECT feature_index, label, count(*) AS total FROM cells GROUP BY ALL) USING (feature_index)
    LEFT JOIN (SELECT *, count(*) AS here FROM cells GROUP BY ALL) USING (feature_index, threshold, label)
)
SELECT feature_index, threshold, sum(on_left)::BIGINT AS left_rows, sum(total - on_left)::BIGINT AS right_rows,
       (left_rows * (1 - sum(on_left ** 2) / left_rows ** 2)
           + right_rows * (1 - sum((total - on_left) ** 2) / right_rows ** 2)) / sum(total) AS weighted_gini,
       1 - sum(total ** 2) / sum(total) ** 2 - weighted_gini AS gain
FROM sides
GROUP BY feature_index, threshold
HAVING right_rows > 0
