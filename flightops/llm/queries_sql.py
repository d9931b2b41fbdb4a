"""DuckDB reference SQL for some of ``queries``, limited to the output columns that can be expressed in SQL."""

URL_VERDICTS = """
    WITH rules(host, path, verdict) AS (
        VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
               ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
    addresses AS (
        SELECT row_number() OVER () AS page, page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT page_id, a.host, a.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
    FROM addresses a
    LEFT JOIN rules r ON ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY page ORDER BY length(rule) DESC) = 1"""

UNIGRAM_SCORES = r"""
    WITH RECURSIVE numbered AS MATERIALIZED (SELECT row_number() OVER () AS document, doc_id, text FROM documents),
    checksums(document, digits, bits, crc) AS (
        SELECT document, coalesce(doc_id::VARCHAR, ''), 0, 4294967295::BIGINT FROM numbered
        UNION ALL
        SELECT document, digits, bits + 1,
               xor(crc >> 1, (xor(crc, ascii(digits[bits // 8 + 1]) >> (bits % 8)) & 1) * 3988292384)
        FROM checksums WHERE bits < 8 * length(digits)),
    tokens AS (
        SELECT document, doc_id, xor(crc, 4294967295) % 7 = 2 AS held_out,
               unnest(list_append(regexp_extract_all(
                   translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[^\x20\x09-\x0D]+'), ' ')) AS token
        FROM numbered JOIN checksums USING (document) WHERE bits = 8 * length(digits)),
    counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
           (SELECT coalesce(sum(seen), 0)::BIGINT FROM counts) AS train_tokens,
           sum(log10((coalesce(seen, 0) + 1)
                     / (SELECT coalesce(sum(seen), 0) + count(*) + 1 FROM counts))) AS base_score
    FROM tokens LEFT JOIN counts USING (token)
    GROUP BY document, doc_id, held_out"""
