"""DuckDB statement of the exact-duplicate marks over a table ``documents``."""

EXACT_DUPLICATES_SQL = r"""
with digests as (
    select doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) as text_sha256
    from documents
),
marked as (
    select doc_id, min(doc_id) over same as keep_id, count(*) over same as group_size, text_sha256
    from digests
    window same as (partition by text_sha256)
)
select doc_id, keep_id, group_size, doc_id = keep_id as kept, text_sha256 from marked
"""
