SELECT title_hash, count(*) AS articles, count(DISTINCT coalesce(title, '')) AS titles,
    count(DISTINCT [published]) AS times, titles > 1 AS collision
FROM articles JOIN {{title_hash}} USING (article_id)
GROUP BY title_hash
HAVING count(*) >= 2
