SELECT section, count(*) AS articles,
    count(*) FILTER (coalesce(title, '') = '') AS no_title,
    count(*) FILTER (coalesce(body, '') = '') AS no_body,
    count(*) FILTER (article_id NOT IN (SELECT article_id FROM {{sentence_split}})) AS no_fragments,
    count(*) FILTER ({{published_time}} IS NULL) AS bad_time,
    count(*) FILTER (article_id > first_id) AS repeats
FROM (SELECT *, min(article_id) OVER (PARTITION BY title, section, url, published, body) AS first_id FROM articles)
GROUP BY section
