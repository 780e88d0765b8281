-- The names in the bodies of the news.
WITH tagged_tokens AS {{labelled_news_tokens}}
SELECT text_id AS article_id, sent_idx, tok_idx, last_idx, text, label FROM {{walked_names}} WHERE sent_idx >= 0
