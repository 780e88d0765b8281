SELECT n.article_id, n.sent_idx, n.tok_idx, n.text AS entity,
    coalesce(string_agg(token, ' ' ORDER BY t.tok_idx) FILTER (n.tok_idx - t.tok_idx BETWEEN 1 AND 5), '')
        AS left_words,
    coalesce(string_agg(token, ' ' ORDER BY t.tok_idx) FILTER (t.tok_idx - last_idx BETWEEN 1 AND 5), '')
        AS right_words
FROM {{body_names}} n JOIN {{token_table}} t USING (article_id, sent_idx)
WHERE n.text IN (SELECT term FROM search_requests)
GROUP BY n.article_id, n.sent_idx, n.tok_idx, n.text
