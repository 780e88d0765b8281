SELECT person, country, count(*) AS sentences, count(DISTINCT article_id) AS articles,
    row_number() OVER (PARTITION BY person ORDER BY count(*) DESC, country)::INT AS rank
FROM (SELECT DISTINCT article_id, sent_idx, text AS person FROM {{body_names}} WHERE label = 'PERSON')
JOIN (SELECT DISTINCT article_id, sent_idx, country FROM {{country_mentions}}) USING (article_id, sent_idx)
GROUP BY person, country
