-- One recommendation per user in the rating log.
-- uses: ranked_votes
SELECT everyone.user_id, winner.movie_id, coalesce(winner.votes, 0) AS votes, movies.title
FROM (SELECT DISTINCT user_id FROM movie_ratings) AS everyone
LEFT JOIN ranked_votes AS winner ON winner.user_id = everyone.user_id AND winner.place = 1
LEFT JOIN movies ON movies.movie_id = winner.movie_id
