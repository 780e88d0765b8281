WITH grown AS (
    SELECT token, label FROM entity_lexicon
    UNION ALL
    SELECT token, label FROM {{lexicon_from_tags}} ANTI JOIN {{lexicon_labels}} USING (token)
), reindexed AS (
    WITH entity_lexicon AS (SELECT * FROM grown)
    SELECT * FROM {{entity_postings}}
)
SELECT article_id, entity, count(*) FILTER (is_old) AS old_postings, count(*) FILTER (NOT is_old) AS new_postings
FROM (SELECT *, true AS is_old FROM {{entity_postings}} UNION ALL SELECT *, false FROM reindexed)
GROUP BY article_id, entity
HAVING old_postings <> new_postings
