-- The tokens of the news with their lexicon labels, in the shape of tagged_tokens.
SELECT article_id AS text_id, sent_idx, tok_idx, token, begin_pos, end_pos, label
FROM {{token_table}} LEFT JOIN {{lexicon_labels}} USING (token)
