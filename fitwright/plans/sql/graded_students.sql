-- The students with both study habits and an outcome.
SELECT * FROM exam_results WHERE isfinite(hours_studied) AND attended_review IS NOT NULL AND passed IN (0, 1)
