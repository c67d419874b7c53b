-- The winning movie of each requesting user who has one.
-- uses: requester_votes
SELECT user_id, movie_id, votes FROM requester_votes WHERE place = 1
