SELECT article_id, sent_idx, tok_idx, token, coalesce(f.lemma, token) AS lemma, f.lemma IS NOT NULL AS known
FROM {{token_table}}
LEFT JOIN (SELECT form, min(lemma) AS lemma FROM lemma_forms GROUP BY form) f ON form = lower(token)
