SELECT article_id, sent_idx, tok_idx, token, label FROM {{chunk_tokens}}
