-- The votes cast for the users who asked for a recommendation.
-- uses: ballots
SELECT * FROM ballots WHERE user_id IN (SELECT user_id FROM recommend_requests)
