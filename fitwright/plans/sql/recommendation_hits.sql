-- For each number of neighbours, what became of the movies recommended at the cut-off.
-- uses: earlier_ratings, standing_ratings
WITH counts AS (
    SELECT unnest([1, 2, 5, 10]) AS k
), neighbours AS (
    SELECT own.user_id, other.user_id AS other_id,
           row_number() OVER (
               PARTITION BY own.user_id ORDER BY sum((own.rating - other.rating) ** 2), other.user_id
           ) AS place
    FROM earlier_ratings AS own
    JOIN earlier_ratings AS other ON own.movie_id = other.movie_id AND own.user_id <> other.user_id
    GROUP BY own.user_id, other.user_id
), winners AS (
    SELECT k, neighbours.user_id, liked.movie_id
    FROM neighbours
    JOIN counts ON place <= k
    JOIN earlier_ratings AS liked ON liked.user_id = other_id AND liked.rating > 3
    ANTI JOIN earlier_ratings AS own ON own.user_id = neighbours.user_id AND own.movie_id = liked.movie_id
    GROUP BY k, neighbours.user_id, liked.movie_id
    QUALIFY row_number() OVER (
        PARTITION BY k, neighbours.user_id ORDER BY count(*) DESC, min(place), liked.movie_id
    ) = 1
)
SELECT k, (SELECT count(DISTINCT user_id) FROM earlier_ratings) AS users, count(winners.movie_id) AS recommended,
       count(rating) AS rated_later, count(*) FILTER (rating > 3) AS hits, hits / nullif(recommended, 0) AS hit_rate
FROM counts LEFT JOIN winners USING (k) LEFT JOIN standing_ratings USING (user_id, movie_id)
GROUP BY k
