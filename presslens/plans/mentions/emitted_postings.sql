-- What each row of the table emitters takes from the table variants.
SELECT e.article_id, e.sent_idx, 'title' AS origin, v.text AS entity
FROM emitters e JOIN variants v ON v.article_id = e.article_id AND v.sent_idx = -1
UNION ALL
SELECT article_id, sent_idx, 'body', text FROM variants WHERE sent_idx >= 0
UNION ALL
SELECT article_id, sent_idx, 'country', country FROM {{variant_countries}}
