SELECT title_hash, published,
    row_number() OVER (PARTITION BY article ORDER BY round(score, 9) DESC, entity)::INT AS rank,
    entity, copies AS postings, score
FROM (SELECT *, copies * ln(max(article) OVER () / count(*) OVER (PARTITION BY entity)) AS score FROM {{memberships}})
QUALIFY rank <= 5
