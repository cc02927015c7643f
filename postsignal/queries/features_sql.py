"""DuckDB reference SQL for the queries in ``features``."""

from postsignal.queries.inputs_sql import (
    BODY_CASED,
    BODY_CLEANED,
    CLEANED_NEW_POSTS,
    CLEANED_POSTS,
    CREATED_TIMESTAMP,
    SPLIT,
    WHITE_SPACE,
)

_TIME = f"""coalesce(hour({CREATED_TIMESTAMP}), 0)::int as created_hour,
    coalesce(isodow({CREATED_TIMESTAMP}) - 1, 0)::int as created_weekday, coalesce(month({CREATED_TIMESTAMP}), 0)::int as created_month"""

_STYLE = rf"""length(body)::int as text_length_chars,
    len(regexp_extract_all(body, '[^{WHITE_SPACE}]+'))::int as text_length_tokens,
    contains(body, 'http')::int as contains_link,
    contains(body, '?')::int as contains_question,
    contains(body, '!')::int as contains_exclaim,
    regexp_matches(body, '[\x{{1F300}}-\x{{1FAFF}}]')::int as emoji_flag,
    len(regexp_extract_all(body, '\p{{Lu}}')) / greatest(length(body), 1) as caps_ratio,
    len(regexp_extract_all(body, '\p{{Nd}}')) / greatest(length(body), 1) as digit_ratio"""

_READING_EASE = """if(body = '', 0, len(string_split(body, ' ')))::int as n_words,
    if(body = '', 0, greatest(len(regexp_extract_all(body, '[.!?]+')), 1))::int as n_sentences,
    if(body = '', 0, list_sum(
        [greatest(len(regexp_extract_all(word, '[aeiouy]+')), 1) for word in string_split(body, ' ')]
    ))::int as n_syllables,
    if(body = '', 0, 206.835 - 1.015 * n_words / n_sentences - 84.6 * n_syllables / n_words) as readability"""

_TRAINING_POSTS = f"(from {SPLIT} where not is_test)"


def _statistics(key: str) -> str:
    return f"""
select {key}, count(ups) as n, avg(ups) as mean_ups, median(ups) as median_ups
from posts where {key} is not null group by {key}"""


def _with_key_features(posts_sql: str, training_sql: str) -> str:
    for key in ("subreddit", "author"):
        posts_sql = f"""(
    select * exclude (mean), mean is not null as {key}_seen,
        coalesce(mean, median({key}_post_count) over (partition by is_test)) as {key}_target_mean
    from (select *, (count({key}) over (partition by is_test, {key}))::double as {key}_post_count from {posts_sql})
    left join (select {key}, avg(ups) as mean from {training_sql} group by {key}) using ({key}))"""
    return posts_sql


def _meta_features(posts_sql: str, training_sql: str) -> str:
    return f"""
select id, is_test, {_TIME}, {_STYLE}, readability,
    subreddit_post_count, author_post_count, subreddit_target_mean, author_target_mean
from (select *, {_READING_EASE} from {_with_key_features(posts_sql, training_sql)})"""


CLEAN_TEXT = f"select id, {BODY_CLEANED} as body, {BODY_CASED} as body_cased from posts"

TIME_FEATURES = f"select id, {_TIME} from posts"

STYLE_FEATURES = (
    f"select id, {_STYLE} from (select id, coalesce(body, '') as body from posts)"
)

READING_EASE = f"select id, {_READING_EASE} from {CLEANED_POSTS}"

POST_COUNTS = """
select id, count(subreddit) over (partition by subreddit) as subreddit_post_count,
    count(author) over (partition by author) as author_post_count
from posts"""

SUBREDDIT_STATISTICS = _statistics("subreddit")

AUTHOR_STATISTICS = _statistics("author")

STRATIFIED_SPLIT = (
    f"select id, ups, ln(1 + ups) as label_log, stratum, is_test from {SPLIT}"
)

HASH_SPLIT = """
select id, ('0x' || md5('42:' || id)[:8])::bigint / 4294967296 as draw, draw < 0.2 as is_test from posts"""

TARGET_MEANS = f"""
select id, is_test, subreddit_target_mean, author_target_mean, subreddit_seen, author_seen
from {_with_key_features(SPLIT, _TRAINING_POSTS)}"""

LEAVE_ONE_OUT_MEANS = f"""
select id, is_test,
    avg(known) over same_subreddit as subreddit_target_mean, count(known) over same_subreddit as subreddit_n,
    avg(known) over same_author as author_target_mean, count(known) over same_author as author_n
from (select *, if(is_test, null, ups) as known from {SPLIT})
window same_subreddit as (partition by subreddit, if(subreddit is null, id, '')
        rows between unbounded preceding and unbounded following exclude current row),
    same_author as (partition by author, if(author is null, id, '')
        rows between unbounded preceding and unbounded following exclude current row)"""

META_FEATURES = _meta_features(SPLIT, _TRAINING_POSTS)

_NEW_POSTS = f"(select *, true as is_test from {CLEANED_NEW_POSTS})"

NEW_POST_META_FEATURES = f"""
select * exclude (is_test) from ({_meta_features(_NEW_POSTS, "(from posts where ups >= 0)")})"""

NEW_POST_MODEL_FEATURES = _meta_features(_NEW_POSTS, _TRAINING_POSTS)
