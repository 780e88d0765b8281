-- The class of every title and fragment that has a token.
SELECT article_id, sent_idx, count(polarity) AS hits,
    greatest(0, least(4, 2 + coalesce(sum(polarity), 0))) AS sentiment
FROM {{token_table}}
LEFT JOIN (SELECT token, min(polarity) AS polarity FROM polarity_words GROUP BY token) USING (token)
GROUP BY article_id, sent_idx
