-- One recommendation per list, where no overlap is distance 0 and the closest user is skipped.
-- uses: listed_ratings
WITH rated AS (
    SELECT * FROM listed_ratings WHERE movie_id IS NOT NULL
), overlaps_found AS (
    SELECT own.user_id, other.user_id AS other_id, sum((own.rating - other.rating) ** 2) AS squared
    FROM rated AS own JOIN rated AS other USING (shelf_id, slot)
    GROUP BY ALL
), neighbours AS (
    SELECT own.user_id, other.user_id AS other_id,
           row_number() OVER (PARTITION BY own.user_id ORDER BY coalesce(squared, 0), other.user_id) AS place
    FROM rating_lists AS own
    JOIN rating_lists AS other ON other.shelf_id = own.shelf_id AND other.user_id <> own.user_id
    LEFT JOIN overlaps_found AS found ON found.user_id = own.user_id AND found.other_id = other.user_id
    QUALIFY place IN (2, 3)
), winners AS (
    SELECT neighbours.user_id, liked.movie_id, liked.title, count(*)::INT AS votes
    FROM neighbours
    JOIN rated AS liked ON liked.user_id = neighbours.other_id AND liked.rating > 3
    ANTI JOIN rated AS own ON own.user_id = neighbours.user_id AND own.slot = liked.slot
    GROUP BY neighbours.user_id, liked.movie_id, liked.title, liked.slot
    QUALIFY row_number() OVER (PARTITION BY neighbours.user_id ORDER BY votes DESC, min(place), liked.slot) = 1
)
SELECT user_id, shelf_id, movie_id, coalesce(votes, 0) AS votes,
       CASE WHEN movie_id IS NULL THEN 'No new recommendations found.' ELSE title END AS recommendation
FROM rating_lists LEFT JOIN winners USING (user_id)
