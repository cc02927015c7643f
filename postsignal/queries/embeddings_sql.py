"""DuckDB SQL equivalents of the queries in ``embeddings``."""

from postsignal.queries.features_sql import META_FEATURES, NEW_POST_MODEL_FEATURES
from postsignal.queries.inputs_sql import CLEANED_POSTS, TOKENS


def _is_valid_embedding(vector: str) -> str:
    return f"(len({vector}) = 64 and len([x for x in {vector} if isfinite(x)]) = 64)"


MEAN_POOLED_EMBEDDINGS = f"""
with elements as (
    select id, place, count(*) as n, avg(value) as mean
    from (select id, unnest(range(64)) as place, unnest(vector::double[]) as value
        from (select id, unnest({TOKENS}) as token from {CLEANED_POSTS}) join token_vectors using (token)
        where {_is_valid_embedding("vector")})
    group by all)
select id, coalesce(max(n), 0)::int as n_known, list(mean order by place) filter (n > 0) as embedding
from posts left join elements using (id) group by id"""

CHECKED_EMBEDDINGS = f"""
select id, status, norm, if(status = 'ok', [if(norm = 0, x, x / norm) for x in vector], null) as unit_embedding
from (
    select posts.id, embedding::double[] as vector,
        case when kept.id is null then 'missing' when {_is_valid_embedding("embedding")} then 'ok' else 'invalid' end as status,
        if(status = 'ok', sqrt(list_sum([x * x for x in embedding::double[]])), null) as norm
    from posts left join (select distinct * from post_embeddings) kept on posts.id = kept.id)"""

STACKED_FEATURES = f"""
select id, is_test, embedding is not null as has_embedding, ln(1 + ups) as label_log,
    coalesce(embedding::double[], repeat([0::double], 64)) || meta as features
from (select id, is_test, list_value(*columns(* exclude (id, is_test)))::double[] as meta from ({META_FEATURES}))
join posts using (id)
left join (select distinct * from post_embeddings where {_is_valid_embedding("embedding")}) using (id)"""

STACKED_NEW_POST_FEATURES = f"""
select id, embedding is not null as has_embedding,
    coalesce(embedding::double[], repeat([0::double], 64)) || meta as features
from (select id, list_value(*columns(* exclude (id, is_test)))::double[] as meta from ({NEW_POST_MODEL_FEATURES}))
left join (select distinct * from new_post_embeddings where {_is_valid_embedding("embedding")}) using (id)"""
