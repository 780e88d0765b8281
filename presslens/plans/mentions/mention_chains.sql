SELECT text_id, label, CASE WHEN label = 'PERSON' THEN last_token ELSE text END AS chain_key,
    first(text ORDER BY length(text) DESC, sent_idx, tok_idx) AS representative, count(*)::INT AS mentions,
    string_agg(sent_idx || ':' || tok_idx || ':' || text, chr(9) ORDER BY sent_idx, tok_idx) AS members
FROM {{walked_names}}
GROUP BY text_id, label, chain_key
