SELECT entity, title_hash, published, {{published_month}} AS month, count(*) AS copies
FROM posting_archive
GROUP BY entity, title_hash, published
