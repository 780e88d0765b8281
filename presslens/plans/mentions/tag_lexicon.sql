SELECT article_id, sent_idx, tok_idx, token, coalesce(l.label, 'O') AS label, l.label IS NOT NULL AS recognized
FROM {{token_table}} LEFT JOIN {{lexicon_labels}} l USING (token)
