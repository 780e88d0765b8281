WITH tagged_tokens AS {{labelled_news_tokens}}
SELECT text_id AS article_id, sent_idx, tok_idx, token, label, chunk_idx, chunk_label FROM {{walked_tokens}}
