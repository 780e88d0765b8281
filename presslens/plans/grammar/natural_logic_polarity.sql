WITH words AS (
    SELECT article_id, sent_idx, tok_idx, token, lower(token) AS word, coalesce(tag, '') AS class,
        class IN ('NOUN', 'PROPN') AS is_noun,
        count(*) FILTER (class = 'CONJ' OR token IN (',', ';', ':', '–')) OVER in_order AS clause,
        is_noun AND NOT lead(is_noun, 1, false) OVER in_order AS ends_nouns
    FROM {{pos_tags}}
    WINDOW in_order AS (PARTITION BY article_id, sent_idx ORDER BY tok_idx)
), triggers AS (
    SELECT article_id, sent_idx, clause, tok_idx AS own,
        word IN ('nicht', 'nie', 'niemals', 'niemand', 'nichts', 'kaum', 'selten', 'wenn', 'falls',
            'kein', 'keine', 'keinem', 'keinen', 'keiner', 'keines') AS negates,
        word IN ('ohne', 'alle', 'jede', 'jedem', 'jeden', 'jeder', 'jedes') AS restricts,
        word IN ('genau', 'meisten') OR class = 'NUM' AS flattens,
        least(tok_idx, min(tok_idx) FILTER (class IN ('VERB', 'AUX')) OVER in_clause) AS negates_from,
        coalesce(
            min(tok_idx) FILTER (ends_nouns)
                OVER (in_clause ORDER BY tok_idx ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING),
            max(tok_idx) OVER in_clause
        ) AS phrase_end
    FROM words
    WINDOW in_clause AS (PARTITION BY article_id, sent_idx, clause)
    QUALIFY negates OR restricts OR flattens
)
SELECT article_id, sent_idx, tok_idx, token,
    CASE
        WHEN bool_or(flattens AND tok_idx > own AND tok_idx <= phrase_end) THEN 'flat'
        WHEN (count(*) FILTER (negates AND tok_idx >= negates_from AND tok_idx <> own)
            + count(*) FILTER (restricts AND tok_idx > own AND tok_idx <= phrase_end)) % 2 = 1 THEN 'down'
        ELSE 'up'
    END AS polarity
FROM words LEFT JOIN triggers USING (article_id, sent_idx, clause)
GROUP BY article_id, sent_idx, tok_idx, token
