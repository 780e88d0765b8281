-- Each archived entity once per article, with the articles numbered in order.
SELECT entity, title_hash, published, dense_rank() OVER (ORDER BY title_hash, published NULLS FIRST) AS article,
    count(*) AS copies
FROM posting_archive
GROUP BY entity, title_hash, published
