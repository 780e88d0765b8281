WITH mentions AS MATERIALIZED {{extract_mentions}}, followers AS (
    SELECT f.text AS token, count(*) AS followers, count(DISTINCT article_id) AS articles, count(p.text) AS in_person
    FROM (SELECT * FROM mentions WHERE kind = 'token' AND label = 'O') f
    LEFT JOIN (SELECT * FROM mentions WHERE kind = 'phrase' AND label = 'PERSON') p
        USING (article_id, sent_idx, tok_idx)
    GROUP BY f.text
)
SELECT *, followers.followers / occurrences AS share
FROM followers JOIN (SELECT token, count(*) AS occurrences FROM {{token_table}} GROUP BY token) USING (token)
WHERE articles >= 2
