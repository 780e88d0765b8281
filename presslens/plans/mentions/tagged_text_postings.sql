WITH mentions AS MATERIALIZED {{walked_mentions}},
    variants AS MATERIALIZED {{mention_variants}},
    emitters AS (SELECT DISTINCT text_id AS article_id, sent_idx FROM tagged_tokens WHERE sent_idx >= 0)
SELECT article_id AS text_id, origin, entity, count(*) AS postings FROM {{emitted_postings}} GROUP BY ALL
