WITH dated AS MATERIALIZED {{dated_postings}}, daily AS (
    SELECT entity, day, count(*) AS postings, count(DISTINCT (title_hash, published)) AS articles
    FROM dated
    GROUP BY ALL
)
SELECT entity, day, postings, articles, articles / total AS share,
    sum(articles) OVER (PARTITION BY entity ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)::BIGINT AS articles_7d
FROM daily JOIN (SELECT day, count(DISTINCT (title_hash, published)) AS total FROM dated GROUP BY day) USING (day)
