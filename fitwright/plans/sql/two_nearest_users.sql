-- Every user's two nearest neighbours.
-- uses: rating_distances
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY distance, other_id))::INT AS neighbour_rank,
       other_id AS neighbour_id, distance, shared_movies
FROM rating_distances
QUALIFY neighbour_rank <= 2
