-- One row per rating in a positional list.
SELECT user_id, slot, shelf_id, movie_id, title, rating
FROM (
    SELECT user_id, shelf_id, unnest(ratings) AS rating, (generate_subscripts(ratings, 1) - 1)::INT AS slot
    FROM rating_lists
)
LEFT JOIN (SELECT DISTINCT ON (shelf_id, slot) * FROM movies ORDER BY movie_id) USING (shelf_id, slot)
WHERE rating BETWEEN 1 AND 5
