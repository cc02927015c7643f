"""Explicit schemas for the input tables, to avoid schema inference on read."""

POST_COLUMNS = ("id", "subreddit", "author", "created_utc", "body", "ups")

POSTS = "id string, subreddit string, author string, created_utc bigint, body string, ups bigint"

TABLES = {
    "posts": POSTS,
    "post_lines": "line_id bigint, source_file string, fetched_at timestamp, line string",
    "new_posts": (
        "id string, subreddit string, author string, created_utc bigint, body string, received_at timestamp"
    ),
    "post_embeddings": "id string, embedding array<float>",
    "new_post_embeddings": "id string, embedding array<float>",
    "run_predictions": (
        f"run_id string, {POSTS}, prediction double, prediction_log double, "
        "prediction_alpha_0p10 double, prediction_alpha_0p50 double, prediction_alpha_0p90 double"
    ),
    "runs": (
        "run_id string, model_type string, started_at timestamp, finished_at timestamp, "
        "tracking_id string, test_size double, log1p_target boolean, intercept double"
    ),
    "run_coefficients": "run_id string, feature string, coefficient double, idf double, max_abs double",
    "run_importances": "run_id string, feature string, importance bigint",
    "token_vectors": "token string, vector array<float>",
    "stop_words": "word string",
}
