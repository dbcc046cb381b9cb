"""Brute-force DuckDB reference SQL for selected corpus queries. Expects views named after the tables."""

NEAREST_EMBEDDINGS_SQL = """
with vectors as (
    select vec_id, list_transform(embedding, lambda x: floor(256 * x::double)) as scaled
    from embeddings
    where len(list_filter(embedding, lambda x: x is null or not isfinite(x))) = 0
)
select query.vec_id as query_id,
    row_number() over (
        partition by query.vec_id order by list_inner_product(query.scaled, other.scaled) desc, other.vec_id
    )::int as rank,
    other.vec_id,
    list_inner_product(query.scaled, other.scaled)::bigint as score
from vectors as query
join vectors as other on query.vec_id != other.vec_id
where query.vec_id % 50 = 0
qualify rank <= 5
"""

NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
with recursive worded as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') as words
    from documents
), sets as (
    select doc_id, list_distinct(if(len(words) < 2, words,
        list_transform(list_zip(words[:-2], words[2:]), lambda pair: pair[1] || ' ' || pair[2]))) as shingles
    from worded
), members as (
    select doc_id, len(shingles) as size, unnest(shingles) as shingle from sets
), links as (
    select one.doc_id, other.doc_id as other_id
    from members as one
    join members as other using (shingle)
    group by one.doc_id, other.doc_id, one.size, other.size
    having 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reached as (
    select doc_id, doc_id as other_id from documents
    union
    select reached.doc_id, links.other_id from reached join links on links.doc_id = reached.other_id
)
select doc_id, len(shingles) as n_shingles, min(other_id) as component_id, doc_id = min(other_id) as kept
from sets
join reached using (doc_id)
group by doc_id, len(shingles)
"""
