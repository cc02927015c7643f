"""DuckDB reference SQL for the queries in ``runs``."""

from postsignal.queries.errors_sql import (
    ERRORS_BY_MONTH,
    ERRORS_BY_SUBREDDIT,
    REGRESSION_METRICS,
)
from postsignal.queries.inputs_sql import METRIC_AGGREGATES, EVALUABLE_PREDICTIONS

_FINISHED_RUNS = """(
    select *, row_number() over (order by finished_at desc, run_id desc) = 1 as is_latest,
        row_number() over (partition by model_type order by finished_at desc, run_id desc) = 1 as is_latest_of_type
    from runs where finished_at is not null)"""

_LATEST_RUN_FILTER = f"run_id = (select run_id from {_FINISHED_RUNS} where is_latest)"

_MEMBER_PREDICTIONS = f"""(
    select * from (
        select distinct run_id, id, ups, prediction from run_predictions
        where isfinite(prediction) and run_id in (select run_id from {_FINISHED_RUNS} where is_latest_of_type))
    qualify count(*) over (partition by id) = count(distinct run_id) over ())"""

LATEST_RUN_ERRORS = f"""
select run_id, scope, label, n, rmse, mae, median_ae, r2
from (
    select *, 'overall' as scope, 'all' as label from ({REGRESSION_METRICS})
    union all by name select *, 'subreddit' as scope, subreddit as label from ({ERRORS_BY_SUBREDDIT})
    union all by name select *, 'month' as scope, month as label from ({ERRORS_BY_MONTH}))
where {_LATEST_RUN_FILTER}"""

LATEST_RUN_REPORT = f"""
select run_id, model_type, test_size, log1p_target, tracking_id, coalesce(n, 0) as n, rmse, mae, median_ae, r2,
    array(select distinct id from {EVALUABLE_PREDICTIONS} where {_LATEST_RUN_FILTER} order by id limit 10) as sample_ids,
    array(select subreddit from ({ERRORS_BY_SUBREDDIT}) where {_LATEST_RUN_FILTER} order by rmse_position) as subreddits,
    array(select month from ({ERRORS_BY_MONTH}) where {_LATEST_RUN_FILTER} order by month) as months,
    array(select rmse from ({ERRORS_BY_MONTH}) where {_LATEST_RUN_FILTER} order by month) as monthly_rmse
from {_FINISHED_RUNS} left join ({REGRESSION_METRICS}) using (run_id) where is_latest"""

PUBLISHED_RUNS = f"""
select run_id, model_type, count(*) as n_rows, count(distinct id) as n_posts,
    count(*) filter (isfinite(prediction)) as n_finite, sum(length(body))::bigint as body_chars
from run_predictions join {_FINISHED_RUNS} using (run_id) group by all"""

LEADERBOARD = f"""
select run_id, model_type, finished_at, coalesce(n, 0) as n, rmse, mae, median_ae, r2, is_latest, is_latest_of_type,
    if(rmse is null, null, rank() over (order by rmse nulls last))::int as rmse_rank
from {_FINISHED_RUNS} left join ({REGRESSION_METRICS}) using (run_id)"""

PREDICTION_SAMPLE = f"""
select distinct id, prediction, ups as label from run_predictions where {_LATEST_RUN_FILTER} order by md5(id), id limit 2000"""

TOP_FEATURES = """
select *, (row_number() over (partition by run_id, kind order by value desc, feature))::int as position
from (
    select run_id, 'coefficient' as kind, feature, coefficient as value from run_coefficients
    union all select run_id, 'importance', feature, importance from run_importances)
where isfinite(value) qualify position <= 20"""

ENSEMBLE_AVERAGE = f"select id, avg(prediction) as prediction, count(*)::int as n_members from {_MEMBER_PREDICTIONS} group by id"

ENSEMBLE_AND_MEMBER_METRICS = f"""
with votes as {_MEMBER_PREDICTIONS},
truth as (select id, first(ups order by run_id desc) as ups from votes group by id),
candidates as (
    select id, run_id as candidate, false as is_ensemble, prediction from votes
    union all select id, 'ensemble', true, avg(prediction) from votes group by id)
select candidate, is_ensemble, {METRIC_AGGREGATES}
from (select *, ups - prediction as residual from candidates join truth using (id) where ups is not null)
group by candidate, is_ensemble"""

RUN_COMPARISON = f"""
with errors as (select distinct run_id, id, abs(residual) as error from {EVALUABLE_PREDICTIONS})
select a.run_id as run_a, b.run_id as run_b, count(*) as n_shared, avg(a.error) as mae_a, avg(b.error) as mae_b,
    count(*) filter (a.error < b.error) as a_better, count(*) filter (b.error < a.error) as b_better,
    count(*) filter (a.error = b.error) as n_tied
from errors a join errors b on a.id = b.id and a.run_id < b.run_id group by all"""
