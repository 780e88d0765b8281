SELECT article_id, replace(body, '/', '') AS body FROM articles
