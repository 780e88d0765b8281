WITH held AS (SELECT entity, list(article) AS articles FROM {{memberships}} GROUP BY entity)
SELECT f.entity, s.entity AS stem, len(f.articles) AS entity_articles, len(s.articles) AS stem_articles,
    len(s.articles) - len(list_intersect(s.articles, f.articles)) AS stem_alone,
    CASE WHEN stem_alone > 0 THEN 'genitive' ELSE 'artefact' END AS verdict
FROM held f JOIN held s ON f.entity = s.entity || 's'
WHERE regexp_matches(f.entity, '^\p{Lu}')
