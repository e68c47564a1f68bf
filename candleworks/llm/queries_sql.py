"""DuckDB statements of the corpus queries whose results SQL can state. The tests compare the two."""

JACCARD_JOIN = r"""
with recursive
split as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) as words
    from documents
),
shingles as (
    select distinct doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda at_word: array_to_string(words[at_word:at_word + 4], ' ')
    )) as shingle
    from split where len(words) > 0
),
sizes as (select doc_id, count(shingle) as n_shingles from documents left join shingles using (doc_id) group by doc_id),
shared as (
    select one.doc_id as a, other.doc_id as b, count(*) as common
    from shingles one join shingles other using (shingle) group by all
),
links as (
    select a, b from shared join sizes one on one.doc_id = a join sizes other on other.doc_id = b
    where 100 * common >= 75 * (one.n_shingles + other.n_shingles - common)
),
reached(doc_id, member) as (
    select doc_id, doc_id from documents
    union
    select doc_id, b from reached join links on a = member
)
select doc_id, n_shingles, min(member) as component_id from sizes join reached using (doc_id) group by all
"""

BENCHMARK_CONTAMINATION = r"""
with
texts as (
    select doc_id, null as item_id, text from documents union all select null, item_id::varchar, text from benchmark
),
split as (
    select doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) as words
    from texts
),
widths as (select distinct least(len(words), 10) as width from split where item_id is not null and len(words) > 0),
stretches as (
    select doc_id, item_id, width, unnest(range(1, len(words) - width + 2)) as first_word, unnest(list_transform(
        range(1, len(words) - width + 2), lambda at_word: array_to_string(words[at_word:at_word + width - 1], ' ')
    )) as stretch
    from split join widths on item_id is null or width = least(len(words), 10)
),
hits as (
    select found.doc_id, item.item_id, unnest(range(found.first_word, found.first_word + found.width)) as word
    from stretches found join stretches item using (stretch)
    where found.doc_id is not null and item.item_id is not null
)
select doc_id, any_value(len(words)) as n_words, count(distinct word) as n_hit, count(distinct hits.item_id) as n_items,
    sha256(coalesce(string_agg(distinct hits.item_id, ',' order by hits.item_id), '')) as items_sha256,
    count(word) > 0 as contaminated
from split left join hits using (doc_id) where doc_id is not null group by doc_id
"""
