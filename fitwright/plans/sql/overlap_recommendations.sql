-- One recommendation per list, from the two nearest lists that share a rated movie with it.
-- uses: listed_ratings
WITH rated AS (
    SELECT * FROM listed_ratings WHERE movie_id IS NOT NULL
), neighbours AS (
    SELECT own.user_id, other.user_id AS other_id,
           row_number() OVER (
               PARTITION BY own.user_id ORDER BY sum((own.rating - other.rating) ** 2), other.user_id
           ) AS place
    FROM rated AS own JOIN rated AS other ON other.movie_id = own.movie_id AND other.user_id <> own.user_id
    GROUP BY own.user_id, other.user_id
), winners AS (
    SELECT neighbours.user_id, liked.movie_id, liked.title, count(*)::INT AS votes
    FROM neighbours
    JOIN rated AS liked ON liked.user_id = neighbours.other_id AND liked.rating > 3
    ANTI JOIN rated AS own ON own.user_id = neighbours.user_id AND own.movie_id = liked.movie_id
    WHERE place <= 2
    GROUP BY neighbours.user_id, liked.movie_id, liked.title
    QUALIFY row_number() OVER (PARTITION BY neighbours.user_id ORDER BY votes DESC, min(place), liked.movie_id) = 1
)
SELECT user_id, movie_id, coalesce(votes, 0) AS votes,
       CASE WHEN movie_id IS NULL THEN 'No new recommendations found.' ELSE title END AS recommendation
FROM rating_lists LEFT JOIN winners USING (user_id)
