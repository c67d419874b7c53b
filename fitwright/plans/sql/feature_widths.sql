-- How many points have each number of features.
SELECT coalesce(len(features), -1)::INT AS width, count(*) AS points,
       count(*) FILTER (len(list_filter(features, lambda value: isfinite(value))) = len(features)) AS finite_points,
       count(*) FILTER (label >= 0) AS labelled_points
FROM feature_points
GROUP BY ALL
