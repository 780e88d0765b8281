WITH context AS (
    SELECT DISTINCT article_id, sent_idx, lemma
    FROM {{tag_lexicon}}
    JOIN {{pos_tags}} USING (article_id, sent_idx, tok_idx)
    JOIN {{lemmas}} USING (article_id, sent_idx, tok_idx)
    WHERE label = 'O' AND tag IN ('VERB', 'ADJ')
)
SELECT entity, row_number() OVER (PARTITION BY entity ORDER BY count(*) DESC, lemma)::INT AS rank, lemma,
    count(*) AS sentences
FROM (SELECT DISTINCT article_id, sent_idx, text AS entity FROM {{body_names}})
JOIN context USING (article_id, sent_idx)
GROUP BY entity, lemma
QUALIFY rank <= 5
