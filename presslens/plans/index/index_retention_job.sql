SELECT {{published_month}} AS month, entity, sum(copies)::BIGINT AS postings, count(*) AS articles
FROM {{index_upsert}}
WHERE NOT coalesce({{published_time}} < TIMESTAMP '2015-11-15 00:00', false)
GROUP BY ALL
