SELECT title_hash, published, count(*) AS postings, count(DISTINCT entity) AS entities,
    string_agg(entity, chr(9) ORDER BY entity) AS all_entities,
    string_agg(DISTINCT entity, chr(9) ORDER BY entity) AS distinct_entities
FROM posting_archive
GROUP BY title_hash, published
