-- The commonest outcome of each combination of study habits.
-- uses: graded_students
SELECT hours_studied, attended_review, count(*) AS students, (avg(passed) > 0.5)::INT AS majority_label,
       greatest(avg(passed), avg(1 - passed)) AS majority_share
FROM graded_students
GROUP BY hours_studied, attended_review
