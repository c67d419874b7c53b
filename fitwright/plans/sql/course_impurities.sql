-- Each course's Gini impurity and commonest outcome.
SELECT course_id, count(*) AS students, 2 * avg(passed) * avg(1 - passed) AS gini,
       (avg(passed) > 0.5)::INT AS majority_label, greatest(avg(passed), avg(1 - passed)) AS majority_share
FROM exam_results
WHERE course_id IS NOT NULL AND passed IN (0, 1)
GROUP BY course_id
