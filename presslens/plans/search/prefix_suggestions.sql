SELECT term, row_number() OVER (PARTITION BY term ORDER BY articles DESC, entity)::INT AS rank, entity, articles
FROM (SELECT DISTINCT term FROM search_requests WHERE term <> '')
JOIN (SELECT entity, count(*) AS articles FROM {{memberships}} GROUP BY entity)
    ON entity[1] = term[1] AND starts_with(entity, term)
QUALIFY rank <= 10
