"""DuckDB reference SQL for the queries in ``errors``."""

from statistics import NormalDist

from postsignal.queries.inputs_sql import (
    CREATED_TIMESTAMP,
    ERROR_AGGREGATES,
    METRIC_AGGREGATES,
    EVALUABLE_PREDICTIONS,
    SPLIT,
)

_INTERVALS = """(
    select *, prediction_alpha_0p10 as low, prediction_alpha_0p90 as high from run_predictions
    where ups is not null and isfinite(low) and isfinite(high))"""

_NORMAL_PERCENTILES = ", ".join(
    f"'{NormalDist().inv_cdf(percent / 100)}'::double" for percent in range(1, 100)
)

REGRESSION_METRICS = (
    f"select run_id, {METRIC_AGGREGATES} from {EVALUABLE_PREDICTIONS} group by run_id"
)

RESIDUALS = """
select run_id, id, ups, prediction, if(isfinite(prediction), ups - prediction, null) as residual,
    abs(residual) as abs_error, length(body)::int as text_length
from run_predictions"""

ERRORS_BY_SUBREDDIT = f"""
select *, (row_number() over (partition by run_id order by rmse, subreddit))::int as rmse_position,
    (row_number() over (partition by run_id order by mae, subreddit))::int as mae_position
from (select run_id, subreddit, {ERROR_AGGREGATES} from {EVALUABLE_PREDICTIONS} where subreddit is not null group by all)"""

ERRORS_BY_MONTH = f"""
select run_id, strftime({CREATED_TIMESTAMP}, '%Y-%m') as month, {ERROR_AGGREGATES} from {EVALUABLE_PREDICTIONS} where month is not null group by all"""

ERRORS_BY_LENGTH = f"""
select run_id, if(size = low, 1, ceil(bins * (size - low) / span))::int as bin,
    low + (bin - 0.5) * span / bins as midpoint, count(*) as n, median(abs(residual)) as median_ae
from (
    select *, length(body) as size, min(size) over run as low, max(size) over run - low as span,
        least(greatest(count(distinct size) over run, 3), 10) as bins
    from {EVALUABLE_PREDICTIONS} window run as (partition by run_id))
group by run_id, bin, low, span, bins"""

RESIDUAL_HISTOGRAM = f"""
with ranges as (
    select run_id, min(residual) as low, (max(residual) - low) / 40 as width from {EVALUABLE_PREDICTIONS} group by run_id),
counts as (
    select run_id, if(width = 0, 0, least(floor((residual - low) / width), 39)) as bin, count(*) as n
    from {EVALUABLE_PREDICTIONS} join ranges using (run_id) group by all)
select run_id, bin::int as bin, low + bin * width as bin_low, bin_low + width as bin_high, coalesce(n, 0) as n
from (select *, unnest(range(40)) as bin from ranges) left join counts using (run_id, bin)"""

QQ_POINTS = f"""
select run_id, unnest(range(1, 100))::int as percent, unnest([{_NORMAL_PERCENTILES}]) as normal_quantile,
    unnest(quantile_cont(residual, {[percent / 100 for percent in range(1, 100)]})) as residual_quantile
from {EVALUABLE_PREDICTIONS} group by run_id"""

SCATTER_SAMPLE = f"""
select run_id, id, subreddit, ups, prediction, residual,
    max(greatest(ups, prediction)) over (partition by run_id) as axis_max
from (select distinct * from {EVALUABLE_PREDICTIONS})
qualify row_number() over (partition by run_id order by md5(id), id) <= 300"""

INTERVAL_COVERAGE = f"""
select run_id, 0.1::double as lower_level, 0.9::double as upper_level, count(*) as n,
    avg((ups between low and high)::int) as coverage, count(*) filter (low > high) as n_crossed,
    avg(high - low) as mean_width
from {_INTERVALS} group by run_id"""

QUANTILE_CALIBRATION = """
select run_id, level, count(*) as n, avg((ups <= bound)::int) as share_below,
    avg(if(ups > bound, level * (ups - bound), (1 - level) * (bound - ups))) as pinball_loss
from (
    select run_id, ups, unnest([0.1, 0.5, 0.9]::double[]) as level,
        unnest([prediction_alpha_0p10, prediction_alpha_0p50, prediction_alpha_0p90]) as bound
    from run_predictions)
where ups is not null and isfinite(bound) group by all"""

REPAIRED_QUANTILES = """
select run_id, id, greatest(ordered[1], 0) as prediction_alpha_0p10, greatest(ordered[2], 0) as prediction_alpha_0p50,
    greatest(ordered[3], 0) as prediction_alpha_0p90, low > middle or middle > high as was_crossed,
    ordered[1] < 0 as was_clipped
from (
    select distinct run_id, id, prediction_alpha_0p10 as low, prediction_alpha_0p50 as middle,
        prediction_alpha_0p90 as high, list_sort([low, middle, high]) as ordered
    from run_predictions where isfinite(low) and isfinite(middle) and isfinite(high))"""

CONFORMAL_INTERVALS = f"""
with scores as (select distinct *, greatest(low - ups, ups - high) as score from {_INTERVALS}),
margins as (
    select run_id, list(score order by score)[ceil(4 * (count(*) + 1) / 5)::bigint] as margin
    from scores where md5(id)[1] <= '7' group by run_id having count(*) >= 4)
select run_id, id, margin, low - margin as lower_bound, high + margin as upper_bound, score <= margin as covered
from scores join margins using (run_id) where md5(id)[1] > '7'"""

GROUP_MEAN_ERRORS = f"""
select subreddit, any_value(n_train) as n_train, count(*) as n_test, any_value(mean) as prediction,
    sqrt(avg((ups - mean) ** 2)) as rmse, avg(abs(ups - mean)) as mae
from (
    select *, count(known) over own as n_train, coalesce(avg(known) over own, avg(known) over ()) as mean
    from (select *, if(is_test, null, ups) as known from {SPLIT}) window own as (partition by subreddit))
where is_test and subreddit is not null group by subreddit"""

MONTHLY_BACKTEST = f"""
select month, count(*) as n, n_history, count(*) filter (own is null) as n_fallback,
    sqrt(avg((ups - coalesce(own, overall)) ** 2)) as rmse, avg(abs(ups - coalesce(own, overall))) as mae
from (
    select *, count(*) over earlier as n_history, avg(ups) over earlier as overall,
        if(subreddit is null, null, avg(ups) over earlier_in_subreddit) as own
    from (select *, strftime({CREATED_TIMESTAMP}, '%Y-%m') as month from posts where ups >= 0 and month is not null)
    window earlier as (order by month groups between unbounded preceding and 1 preceding),
        earlier_in_subreddit as (
            partition by subreddit order by month groups between unbounded preceding and 1 preceding))
where n_history > 0 group by month, n_history"""
