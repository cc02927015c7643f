"""DuckDB reference SQL for the queries in ``ingestion``."""

from postsignal.queries.inputs_sql import BODY_CLEANED, CLEANED_POSTS, CREATED_TIMESTAMP


def _json_string_field(name: str) -> str:
    return f"case when json_type(record, '$.{name}') = 'VARCHAR' then record ->> '$.{name}' end as {name}"


def _json_integer_field(name: str) -> str:
    return rf"try_cast(regexp_extract(record ->> '$.{name}', '^(-?[0-9]+)(\.0+)?$', 1) as bigint) as {name}"


PARSED_LINES = f"""(
    select *, {_json_string_field("id")}, {_json_string_field("subreddit")}, {_json_string_field("author")}, {_json_integer_field("created_utc")}, {_json_string_field("body")},
        {_json_integer_field("ups")}
    from (select *, case when try(json_type(line)) = 'OBJECT' then line end as record from post_lines))"""

PREPARED_POSTS = f"""
select line_id, id, subreddit, author, created_utc, {BODY_CLEANED} as body, ups
from {PARSED_LINES} where id is not null"""

NEWEST_CRAWLS = f"""
select id, subreddit, author, created_utc, {BODY_CLEANED} as body, ups, line_id, fetched_at
from {PARSED_LINES} where id is not null
qualify row_number() over (partition by id order by fetched_at desc, line_id desc) = 1"""

FILE_AUDIT = rf"""
select source_file, count(*) as n_lines,
    count(*) filter (regexp_full_match(coalesce(line, ''), '[ \t\r\n]*')) as n_blank,
    count(*) - count(record) - n_blank as n_malformed,
    count(record) - count(id) as n_no_id,
    count(id) as n_accepted,
    count(id) filter (subreddit is null) as n_no_subreddit,
    count(id) filter (author is null) as n_no_author,
    count(id) filter (body is null) as n_no_body,
    count(id) filter ({CREATED_TIMESTAMP} is null) as n_bad_time,
    count(id) filter (ups is null or ups < 0) as n_bad_ups,
    count(distinct id) as n_ids
from {PARSED_LINES} group by source_file"""

MERGED_POSTS = f"""
with crawls as ({NEWEST_CRAWLS})
select * exclude (line_id, fetched_at), if(id in (select id from posts), 'updated', 'inserted') as origin from crawls
union all by name
select *, 'kept' as origin from {CLEANED_POSTS} anti join crawls using (id)"""

SUBREDDIT_MEANS_BEFORE_AND_AFTER = f"""
select subreddit, count(old) as n_before, avg(old) as mean_before, count(new) as n_after, avg(new) as mean_after
from (select subreddit, ups as old from posts union all by name select subreddit, ups as new from ({MERGED_POSTS}))
where subreddit is not null group by subreddit"""
