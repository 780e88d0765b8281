WITH votes AS (
    SELECT token, right(token, 3) AS ending, tag FROM tagged_tokens WHERE tag IS NOT NULL
), by_word AS (
    SELECT token, tag FROM votes GROUP BY token, tag
    QUALIFY row_number() OVER (PARTITION BY token ORDER BY count(*) DESC, tag) = 1
), by_ending AS (
    SELECT ending, tag FROM votes GROUP BY ending, tag
    QUALIFY row_number() OVER (PARTITION BY ending ORDER BY count(*) DESC, tag) = 1
)
SELECT article_id, sent_idx, tok_idx, t.token,
    coalesce(w.tag, e.tag, (SELECT tag FROM votes GROUP BY tag ORDER BY count(*) DESC, tag LIMIT 1)) AS tag,
    CASE WHEN w.tag IS NOT NULL THEN 'word' WHEN e.tag IS NOT NULL THEN 'ending' ELSE 'default' END AS basis
FROM {{token_table}} t
LEFT JOIN by_word w ON w.token = t.token
LEFT JOIN by_ending e ON e.ending = right(t.token, 3)
