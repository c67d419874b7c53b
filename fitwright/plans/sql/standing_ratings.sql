-- The rating that stands for each user and movie at the end of the log.
SELECT user_id, movie_id, rating, rating_id
FROM movie_ratings
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating_id DESC) = 1
    AND rating BETWEEN 1 AND 5
