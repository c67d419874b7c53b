-- Each course's least-squares line of score on hours studied.
SELECT course_id, count(*) AS students,
       CASE WHEN count(DISTINCT hours_studied) > 1 THEN regr_slope(score, hours_studied) END AS slope,
       CASE WHEN count(DISTINCT hours_studied) > 1 THEN regr_intercept(score, hours_studied) END AS intercept
FROM exam_results
WHERE course_id IS NOT NULL AND isfinite(hours_studied) AND isfinite(score)
GROUP BY course_id
