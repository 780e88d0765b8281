SELECT s.text_id, s.sent_idx, coalesce(string_agg(token, chr(9) ORDER BY t.sent_idx, tok_idx), '') AS words,
    count(token)::INT AS word_count
FROM (SELECT DISTINCT text_id, sent_idx, unnest([-1, sent_idx]) AS part FROM tagged_tokens WHERE sent_idx >= 0) s
LEFT JOIN tagged_tokens t ON t.text_id = s.text_id AND t.sent_idx = s.part AND t.label NOT IN ('', 'O')
GROUP BY s.text_id, s.sent_idx
