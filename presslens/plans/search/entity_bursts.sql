WITH daily AS MATERIALIZED {{entity_timeline}}
SELECT d.entity, d.day, d.articles, coalesce(sum(p.articles), 0)::BIGINT AS prior_articles
FROM daily d LEFT JOIN daily p ON p.entity = d.entity AND p.day BETWEEN d.day - 7 AND d.day - 1
WHERE d.articles >= 3 AND d.day > (SELECT min(day) FROM daily) + 6
GROUP BY d.entity, d.day, d.articles
HAVING 7 * d.articles >= 5 * prior_articles
