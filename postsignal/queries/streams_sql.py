"""DuckDB reference SQL for the results of the queries in ``streams`` after all input has been processed."""

from postsignal.queries.inputs_sql import CREATED_TIMESTAMP, EVALUABLE_PREDICTIONS
from postsignal.queries.text_models_sql import NEW_POST_SCORES

_DISTINCT_NEW_POSTS = "(select distinct * from new_posts)"

STREAMED_POST_SCORES = f"""
select id, received_at, run_id, prediction_log, prediction from ({NEW_POST_SCORES}) join {_DISTINCT_NEW_POSTS} using (id)"""

STREAMED_POST_TARGET_MEANS = f"""
with labelled as (from posts where ups >= 0),
subreddits as (select subreddit, count(*) as n, avg(ups) as mean from labelled group by all),
authors as (select author, count(*) as n, avg(ups) as mean from labelled group by all)
select id,
    coalesce(subreddits.n, 0) as subreddit_n,
    coalesce(subreddits.mean, (select avg(ups) from labelled)) as subreddit_target_mean,
    coalesce(authors.n, 0) as author_n,
    coalesce(authors.mean, (select avg(ups) from labelled)) as author_target_mean
from {_DISTINCT_NEW_POSTS} left join subreddits using (subreddit) left join authors using (author)"""

TARGET_STATISTICS = """
select key_type, key_value, count(*) as n_posts, count(ups) as n_scored, avg(ups) as mean_ups
from (select ups, unnest(['subreddit', 'author']) as key_type, unnest([subreddit, author]) as key_value from posts)
where key_value is not null group by all"""

DAILY_POSTS = f"""
select subreddit, strftime({CREATED_TIMESTAMP}, '%Y-%m-%d') as day, count(*) as n_posts,
    count(*) filter (epoch_us(received_at) > epoch_us({CREATED_TIMESTAMP} + interval 1 hour)) as n_late
from {_DISTINCT_NEW_POSTS} where subreddit is not null and day is not null group by all"""

WEEKLY_ERRORS = f"""
select run_id, strftime(date_trunc('week', {CREATED_TIMESTAMP}), '%Y-%m-%d') as week_start, count(*) as n,
    avg(residual) as bias, avg(abs(residual)) as mae, sqrt(avg(residual * residual)) as rmse,
    avg((ups between prediction_alpha_0p10 and prediction_alpha_0p90)::int)
        filter (isfinite(prediction_alpha_0p10) and isfinite(prediction_alpha_0p90)) as coverage
from {EVALUABLE_PREDICTIONS} where week_start is not null group by all"""
