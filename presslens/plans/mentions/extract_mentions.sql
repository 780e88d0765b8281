WITH tagged_tokens AS {{labelled_news_tokens}}
SELECT * FROM {{walked_mentions}}
