"""Equivalent DuckDB SQL for the queries in ``terms``."""

from postsignal.queries.inputs_sql import (
    CLEANED_NEW_POSTS,
    CLEANED_POSTS,
    SPLIT,
    char_counts,
    vocabulary,
    weights,
    word_counts,
    word_vocabulary,
)

_WORDS = word_vocabulary(CLEANED_POSTS)
_CHARS = vocabulary(char_counts(CLEANED_POSTS), CLEANED_POSTS)

WORD_COUNTS = f"""
select id, term, len(string_split(term, ' '))::int as n_words, occurrences::int as occurrences
from {word_counts(CLEANED_POSTS)}"""

WORD_VOCABULARY = f"""
select term, (row_number() over (order by term) - 1)::int as term_index, occurrences, n_posts, idf from {_WORDS}"""

WORD_WEIGHTS = f"select * from {weights(word_counts(CLEANED_POSTS), _WORDS)}"

CHAR_VOCABULARY = f"select term as feature, occurrences, n_posts, idf from {_CHARS}"

RANKED_CHAR_GRAMS = f"""
select *, if(is_kept, row_number() over (partition by is_kept order by feature) - 1, null)::int as feature_index
from (
    select *, row_number() over ranking as position,
        sum(occurrences) over ranking / sum(occurrences) over () as coverage, position <= 20000 as is_kept
    from ({CHAR_VOCABULARY}) window ranking as (order by occurrences desc, feature))"""

CHAR_WEIGHT_SUMMARY = f"""
select id, count(term)::int as n_features, coalesce(sum(weight), 0) as weight_sum,
    first(term order by weight desc, term) as top_feature, max(weight) as top_weight
from posts left join {weights(char_counts(CLEANED_POSTS), _CHARS)} using (id) group by id"""

NEW_POST_WEIGHTS = f"""
select id, term as feature, 'word' as block, weight from {weights(word_counts(CLEANED_NEW_POSTS), _WORDS)}
union all
select id, term, 'char', weight from {weights(char_counts(CLEANED_NEW_POSTS), _CHARS)}"""

SCALED_WORD_WEIGHTS = f"""
with split as {SPLIT}, training as (from split where not is_test)
select id, term, is_test, weight / max(weight) filter (not is_test) over (partition by term) as value
from {weights(word_counts("split"), word_vocabulary("training"))} join split using (id)"""

TOP_TERMS_BY_SUBREDDIT = f"""
select subreddit, term,
    (row_number() over (partition by subreddit order by round(sum(weight), 6) desc, term))::int as position,
    sum(weight) as total_weight, count(*) as n_posts
from ({WORD_WEIGHTS}) join posts using (id) where subreddit is not null
group by subreddit, term qualify position <= 20"""

REFRESHED_WORD_VOCABULARY = f"""
with corpus as (
    select id, body from {CLEANED_POSTS} union all select id, body from {CLEANED_NEW_POSTS} anti join posts using (id))
select *, term not in (select term from {_WORDS}) as is_new from {word_vocabulary("corpus")}"""
