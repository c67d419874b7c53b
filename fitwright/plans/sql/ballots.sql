-- Each vote of a neighbour for a movie that they liked and the user has not rated.
-- uses: two_nearest_users, standing_ratings
SELECT near.user_id, near.neighbour_rank, near.neighbour_id, liked.movie_id, liked.rating
FROM two_nearest_users AS near
JOIN standing_ratings AS liked ON liked.user_id = near.neighbour_id AND liked.rating > 3
ANTI JOIN standing_ratings AS own ON own.user_id = near.user_id AND own.movie_id = liked.movie_id
