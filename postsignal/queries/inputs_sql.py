"""DuckDB subqueries that the SQL statements of several queries share.

The ``*_sql`` modules state what the queries beside them return, in the plainest way and with no regard for
scale. The tests compare the two.
"""

WHITE_SPACE = r"\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

BODY_CASED = f"""trim(regexp_replace(regexp_replace(regexp_replace(
    coalesce(body, ''), '(?s)```.*?```', ' ', 'g'), 'https?://[^{WHITE_SPACE}]+', ' ', 'g'),
    '[{WHITE_SPACE}]+', ' ', 'g'), ' ')"""

# DuckDB lower-cases letter by letter. Unicode has two more rules: for the dotted I, and for a word's last sigma.
BODY_CLEANED = rf"""lower(regexp_replace(replace({BODY_CASED}, 'İ', 'i' || chr(775)),
    '([\p{{Lu}}\p{{Ll}}])Σ($|[^\p{{Lu}}\p{{Ll}}])', '\1ς\2', 'g'))"""

TOKENS = r"regexp_extract_all(body, '[\p{L}\p{N}_]{2,}')"

CREATED_TIMESTAMP = """(case when created_utc between -9223372036 and 9223372036
    then make_timestamp(created_utc * 1000000) end)"""

CLEANED_POSTS = f"(select * replace ({BODY_CLEANED} as body) from posts)"

CLEANED_NEW_POSTS = (
    f"(select distinct * replace ({BODY_CLEANED} as body) from new_posts)"
)

SPLIT = f"""(
    select *, row_number() over (partition by stratum order by md5('42:' || id), id)
        <= ceil(count(*) over (partition by stratum) / 5) as is_test
    from (select *, (ups > median(ups) over ())::int as stratum from {CLEANED_POSTS} where ups >= 0))"""

EVALUABLE_PREDICTIONS = "(select *, ups - prediction as residual from run_predictions where ups is not null and isfinite(prediction))"

ERROR_AGGREGATES = (
    "count(*) as n, sqrt(avg(residual * residual)) as rmse, avg(abs(residual)) as mae"
)

METRIC_AGGREGATES = f"""{ERROR_AGGREGATES}, median(abs(residual)) as median_ae,
    case when min(ups) < max(ups) then 1 - avg(residual * residual) / var_pop(ups)
        else (max(abs(residual)) = 0)::double end as r2"""


def word_counts(posts: str) -> str:
    return f"""(
    select id, term, count(*) as occurrences
    from (
        select id, unnest(words || [words[i] || ' ' || words[i + 1] for i in range(1, len(words))]) as term
        from (
            select id, [word for word in {TOKENS} if not list_contains(stop_list, word)] as words
            from (select *, (select coalesce(list(word), []) from stop_words) as stop_list from {posts})))
    group by all)"""


def char_counts(posts: str) -> str:
    return f"""(
    select id, 'char::' || substr(body, start, size) as term, count(*) as occurrences
    from (select *, unnest(range(1, length(body) - size + 2)) as start
        from (select id, body, unnest([3, 4, 5]) as size from {posts}))
    group by all)"""


def vocabulary(counts: str, posts: str, selection: str = "") -> str:
    return f"""(
    select term, sum(occurrences)::bigint as occurrences, count(*) as n_posts,
        ln((1 + (select count(*) from {posts})) / (1 + count(*))) + 1 as idf
    from {counts} group by term {selection})"""


def word_vocabulary(posts: str) -> str:
    return vocabulary(
        word_counts(posts),
        posts,
        "having n_posts >= 2 order by 2 desc, term limit 5000",
    )


def weights(counts: str, fitted: str) -> str:
    return f"""(
    select id, term, raw / coalesce(nullif(sqrt(sum(raw * raw) over (partition by id)), 0), 1) as weight
    from (select id, term, counts.occurrences * idf as raw from {counts} counts join {fitted} using (term)))"""
