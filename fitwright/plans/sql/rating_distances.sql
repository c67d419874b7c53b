-- The distance between any two users who share a rated movie.
-- uses: standing_ratings
SELECT own.user_id, other.user_id AS other_id, count(*) AS shared_movies,
       sqrt(sum((own.rating - other.rating) ** 2)) AS distance
FROM standing_ratings AS own
JOIN standing_ratings AS other ON own.movie_id = other.movie_id AND own.user_id <> other.user_id
GROUP BY ALL
