WITH filed AS (
    SELECT *, count(*) OVER (PARTITION BY month, section) AS total
    FROM (SELECT article_id, section, {{published_month}} AS month FROM articles)
)
SELECT month, section, country, count(DISTINCT article_id) AS articles,
    count(DISTINCT (article_id, sent_idx, tok_idx)) AS words, count(DISTINCT article_id) / min(total) AS share
FROM {{country_mentions}} JOIN filed USING (article_id)
GROUP BY month, section, country
