-- The ranked candidates of the users who asked for a recommendation.
-- uses: ranked_votes
SELECT * FROM ranked_votes WHERE user_id IN (SELECT user_id FROM recommend_requests)
