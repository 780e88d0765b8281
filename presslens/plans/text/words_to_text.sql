SELECT text_id, sent_idx, string_agg(' ' || token, '' ORDER BY tok_idx) AS text,
    coalesce(string_agg(' ' || token, '' ORDER BY tok_idx) FILTER (label NOT IN ('', 'O')), '') AS entity_text
FROM tagged_tokens
GROUP BY text_id, sent_idx
