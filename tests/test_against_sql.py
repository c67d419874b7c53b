"""Compare job results with equivalent SQL queries run in DuckDB."""

import pytest

from fitwright.plans import clustering, flood, rasters, recommender, trees
from tests.support.compare import assert_same

PIXEL_KEY = "scene_id y x"
CASES = [
    (recommender.movie_recommend, "request_answers", "request_id"),
    (recommender.movie_recommend_all_users, "user_recommendations", "user_id"),
    (recommender.movie_recommend_lists, "list_recommendations", "user_id"),
    (recommender.recommend, "overlap_recommendations", "user_id"),
    (recommender.ratings_unpivot, "listed_ratings", "user_id slot"),
    (recommender.ratings_merge, "rating_changes", "user_id movie_id"),
    (recommender.user_distance, "requester_distances", "user_id other_id"),
    (recommender.nearest_users, "two_nearest_users", "user_id neighbour_rank"),
    (
        recommender.corated_pairs,
        "requester_shared_ratings",
        "user_id neighbour_id movie_id",
    ),
    (
        recommender.unseen_liked_items,
        "requester_ballots",
        "user_id neighbour_rank movie_id",
    ),
    (recommender.item_votes, "requester_votes", "user_id movie_id"),
    (recommender.top_item, "requester_winners", "user_id"),
    (recommender.recommend_holdout_eval, "recommendation_hits", "k"),
    (rasters.raster_validate, "scene_statuses", "scene_id"),
    (rasters.speckle_filter, "filtered_radar", PIXEL_KEY),
    (rasters.ndwi, "water_index", PIXEL_KEY),
    (rasters.band_select, "colour_bands", PIXEL_KEY),
    (rasters.raster_normalize, "scaled_colours", PIXEL_KEY),
    (rasters.feature_stack, "pixel_features", PIXEL_KEY),
    (rasters.classification_metrics, "water_rule_scores", "scene_id"),
    (rasters.class_distribution, "mask_class_shares", "scene_id label"),
    (flood.pixel_samples, "labelled_pixels", PIXEL_KEY),
    (clustering.feature_shape, "feature_widths", "width"),
    (trees.split_candidates, "threshold_gains", "feature_index threshold"),
    (trees.feature_assemble, "exam_training_rows", "student_id"),
    (trees.gini_impurity, "course_impurities", "course_id"),
    (trees.majority_label, "habit_majorities", "hours_studied attended_review"),
    (trees.split_gain, "review_gains", "course_id"),
]


@pytest.mark.parametrize(
    ("job", "sql", "key"), CASES, ids=[job.__name__ for job, _, _ in CASES]
)
def test_job_matches_reference_sql(spark, tables, job, sql, key):
    assert_same(job(spark, tables), tables.query(sql), *key.split())
