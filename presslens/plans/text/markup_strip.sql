SELECT page_id, CASE WHEN words = [] THEN '' ELSE array_to_string(words, ' ') END AS text, len(words)::INT AS tokens
FROM (SELECT page_id, {{visible_words}} AS words FROM pages)
