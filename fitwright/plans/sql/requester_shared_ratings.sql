-- The movies that a requesting user and each of their neighbours both rated.
-- uses: two_nearest_users, standing_ratings
SELECT near.user_id, near.neighbour_id, own.movie_id, own.rating, other.rating AS neighbour_rating
FROM two_nearest_users AS near
JOIN standing_ratings AS own ON own.user_id = near.user_id
JOIN standing_ratings AS other ON other.user_id = near.neighbour_id AND other.movie_id = own.movie_id
WHERE near.user_id IN (SELECT user_id FROM recommend_requests)
