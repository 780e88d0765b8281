-- The token and phrase mentions of tagged_tokens.
WITH walked AS MATERIALIZED {{walked_tokens}}
SELECT text_id AS article_id, sent_idx, tok_idx, 'token' AS kind, token AS text, label FROM walked
UNION ALL
SELECT text_id, sent_idx, tok_idx, 'phrase', phrase, chunk_label FROM walked WHERE extends
