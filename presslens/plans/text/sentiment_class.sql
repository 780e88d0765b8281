SELECT article_id, coalesce(hits, 0)::INT AS hits, coalesce(sentiment, 2)::INT AS sentiment
FROM articles LEFT JOIN (SELECT * FROM {{fragment_sentiment}} WHERE sent_idx = 0) USING (article_id)
