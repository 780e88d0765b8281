WITH ranked AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY articles DESC, entity)::INT AS rank
    FROM (
        SELECT published[:6] AS month, date_trunc('month', day) AS first_day, entity,
            count(DISTINCT (title_hash, published)) AS articles
        FROM {{dated_postings}}
        GROUP BY ALL
    )
)
SELECT r.month, r.rank, r.entity, r.articles, p.rank AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.entity = r.entity AND p.first_day = r.first_day - INTERVAL 1 MONTH
WHERE r.rank <= 20
