-- One recommendation per request.
-- uses: ranked_votes
SELECT DISTINCT request.request_id, request.user_id, winner.movie_id, coalesce(winner.votes, 0) AS votes,
       CASE WHEN winner.movie_id IS NULL THEN 'No new recommendations found.' ELSE movies.title END AS recommendation
FROM recommend_requests AS request
LEFT JOIN ranked_votes AS winner ON winner.user_id = request.user_id AND winner.place = 1
LEFT JOIN movies ON movies.movie_id = winner.movie_id
