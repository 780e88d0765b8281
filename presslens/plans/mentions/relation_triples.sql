WITH pairs AS (
    SELECT text_id, sent_idx, tok_idx, text AS subject, lead(text) OVER w AS target, last_place,
        lead(first_place) OVER w AS next_place
    FROM {{walked_names}}
    WINDOW w AS (PARTITION BY text_id, sent_idx ORDER BY tok_idx)
), triples AS (
    SELECT text_id, sent_idx, tok_idx, subject,
        array_to_string(words[last_place + 1:next_place - 1], ' ') AS relation, target
    FROM pairs
    JOIN (SELECT text_id, sent_idx, list(token ORDER BY tok_idx) AS words FROM tagged_tokens GROUP BY ALL)
        USING (text_id, sent_idx)
    WHERE next_place - last_place - 1 BETWEEN 1 AND 5
)
SELECT *,
    count(*) OVER (PARTITION BY subject, relation, target) / count(*) OVER (PARTITION BY subject, target) AS confidence
FROM triples
