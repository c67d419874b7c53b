-- The distances from the users who asked for a recommendation.
-- uses: rating_distances
SELECT * FROM rating_distances WHERE user_id IN (SELECT user_id FROM recommend_requests)
