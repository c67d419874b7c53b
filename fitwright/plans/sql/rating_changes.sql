-- How the matrix changed after the cut-off.
-- uses: earlier_ratings, standing_ratings
SELECT user_id, movie_id, earlier.rating AS old_rating, standing.rating AS new_rating,
       CASE WHEN earlier.rating IS NULL THEN 'inserted' WHEN standing.rating IS NULL THEN 'deleted'
            WHEN earlier.rating = standing.rating THEN 'unchanged' ELSE 'updated' END AS change
FROM earlier_ratings AS earlier FULL JOIN standing_ratings AS standing USING (user_id, movie_id)
