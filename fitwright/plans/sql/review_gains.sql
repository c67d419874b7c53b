-- Per course, the Gini gain of splitting by review attendance.
-- uses: graded_students
SELECT course_id, 2 * sum(passes) * sum(size - passes) / sum(size) ** 2 AS gini,
       sum(2 * passes * (size - passes) / size) / sum(size) AS weighted_gini, gini - weighted_gini AS gain
FROM (SELECT course_id, attended_review, count(*) AS size, sum(passed) AS passes FROM graded_students GROUP BY ALL)
WHERE course_id IS NOT NULL
GROUP BY course_id
