-- The complete chunks of tagged_tokens.
SELECT text_id, sent_idx, chunk_idx AS tok_idx, arg_max(phrase, turn) AS text, chunk_label AS label,
    arg_min(begin_pos, turn) AS begin_pos, arg_max(end_pos, turn) AS end_pos, count(*)::INT AS tokens,
    max(w.tok_idx) AS last_idx, arg_max(token, turn) AS last_token, min(place) AS first_place, max(place) AS last_place
FROM {{walked_tokens}} w
GROUP BY text_id, sent_idx, chunk_idx, chunk_label
