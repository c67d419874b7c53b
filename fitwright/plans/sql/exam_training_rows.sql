-- The graded students as feature vectors with a label.
-- uses: graded_students
SELECT student_id, [hours_studied, attended_review::DOUBLE] AS features, passed AS label FROM graded_students
