SELECT entity, label, {{published_month}} AS month, count(*) AS sentences,
    count(*) FILTER (sentiment < 2) AS negative, count(*) FILTER (sentiment > 2) AS positive,
    avg(sentiment) AS mean_class
FROM (SELECT DISTINCT article_id, sent_idx, text AS entity, label FROM {{body_names}})
JOIN {{fragment_sentiment}} USING (article_id, sent_idx)
JOIN articles USING (article_id)
GROUP BY ALL
