"""DuckDB reference SQL for the corpus queries, to the extent that their results can be expressed in SQL."""

EXACT_DUPLICATES = """
    SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
           doc_id = max(doc_id) OVER equal AS kept, text_sha256
    FROM (
        SELECT doc_id,
               sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
                   AS text_sha256
        FROM documents)
    WINDOW equal AS (PARTITION BY text_sha256)"""

DOCUMENT_AND_SOURCE_SIZES = r"""
    SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
    FROM (
        SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
        FROM documents)"""
