-- The ratings as they stood at the default cut-off.
SELECT user_id, movie_id, rating
FROM movie_ratings
WHERE rated_at < TIMESTAMPTZ '2025-03-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating_id DESC) = 1
    AND rating BETWEEN 1 AND 5
