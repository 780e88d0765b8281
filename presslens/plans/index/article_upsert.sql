SELECT *
FROM (
    SELECT url, 'stored' AS origin, article_id AS source_id, title, section, published, body FROM articles
    UNION ALL
    SELECT url, 'feed', line_id, title, section, published, body FROM {{news_scan}} WHERE status = 'ok'
)
WHERE url <> ''
QUALIFY row_number() OVER (PARTITION BY url ORDER BY {{published_time}} DESC NULLS LAST, origin, source_id DESC) = 1
