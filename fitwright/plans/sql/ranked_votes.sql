-- Every user's candidate movies, best first.
-- uses: ballots
SELECT user_id, movie_id, count(*)::INT AS votes, min(neighbour_rank) AS first_rank,
       (row_number() OVER (PARTITION BY user_id ORDER BY votes DESC, first_rank, movie_id))::INT AS place
FROM ballots
GROUP BY user_id, movie_id
