"""DuckDB queries for the output columns of the predefined jobs that can be expressed in SQL."""

UNIGRAM_SCORES = r"""
with docs as (
    select doc_id, doc_id in (from held_out_ids) as held_out,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as text
    from documents
), tokens as (
    select doc_id, held_out, unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), ' end')) as token
    from docs
), counts as (
    select token, count(*) as seen from tokens where not held_out group by token
), sizes as (
    select coalesce(sum(seen), 0)::bigint as n_all, count(*) as n_distinct from counts
)
select doc_id, held_out, count(*) as n_tokens, count(seen) as n_known, (select n_all from sizes) as train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (select n_all + n_distinct + 1 from sizes))) as base_score
from tokens left join counts using (token)
group by doc_id, held_out
"""

URL_PARTS_AND_RULES = """
with parts as (
    select page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) as path
    from pages
), rules(rule_host, rule_path) as (
    values ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
)
select page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) as rule
from parts left join rules on ends_with('.' || host, '.' || rule_host) and starts_with(path, rule_path)
group by page_id, host, path
"""
