-- The table mentions with the stems of its possible genitives.
SELECT article_id, sent_idx, tok_idx, kind, 0 AS variant, text, label FROM mentions
UNION ALL
SELECT article_id, sent_idx, tok_idx, kind, 1, text[:-2], label FROM mentions
WHERE regexp_matches(text, '^\p{Lu}') AND ends_with(text, 's')
