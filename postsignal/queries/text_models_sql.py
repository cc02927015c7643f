"""Equivalent DuckDB SQL for the queries in ``text_models`` that require no model fitting."""

from postsignal.queries.inputs_sql import (
    CLEANED_NEW_POSTS,
    char_counts,
    weights,
    word_counts,
)

NEW_POST_SCORES = f"""
with run as (
    from runs where model_type = 'baseline' and finished_at is not null order by finished_at desc, run_id desc limit 1),
model as (select feature as term, * from run_coefficients semi join run using (run_id)),
queue as {CLEANED_NEW_POSTS},
entries as ({weights(word_counts("queue"), "model")} union all {weights(char_counts("queue"), "model")}),
outputs as (
    select id, (select run_id from run) as run_id, count(term)::int as n_features,
        coalesce(sum(coefficient * weight / if(max_abs = 0, 1, max_abs)), 0) as total
    from queue left join (entries join model using (term)) using (id) group by id)
select id, run_id, n_features, coalesce(intercept, 0) + total as prediction_log,
    if(log1p_target, exp(prediction_log) - 1, prediction_log) as prediction
from outputs join run using (run_id)"""
