WITH members AS MATERIALIZED (
    SELECT entity, article, count(*) OVER (PARTITION BY entity) AS articles FROM {{memberships}}
)
SELECT a.entity AS entity_a, b.entity AS entity_b, count(*) AS shared, a.articles AS articles_a,
    b.articles AS articles_b, count(*) * (SELECT max(article) FROM members) / (a.articles * b.articles) AS lift
FROM members a JOIN members b ON a.article = b.article AND a.entity < b.entity
GROUP BY a.entity, b.entity, a.articles, b.articles
HAVING count(*) >= 2
