WITH delivery AS MATERIALIZED {{delivered_postings}}
SELECT entity, title_hash, published, count(*) AS copies
FROM (
    SELECT entity, title_hash, published FROM posting_archive ANTI JOIN delivery USING (title_hash, published)
    UNION ALL
    SELECT * FROM delivery
)
GROUP BY ALL
