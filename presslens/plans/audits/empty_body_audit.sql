SELECT article_id, title, published, CASE WHEN body IS NULL THEN 'null_body' ELSE 'empty_body' END AS reason
FROM articles
WHERE coalesce(body, '') = ''
