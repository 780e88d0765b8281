WITH articles AS (
    SELECT sentence_id AS article_id, sentence AS title, NULL::VARCHAR AS body FROM rated_sentences
), lists AS (
    SELECT article_id AS sentence_id, string_agg(text || '&&' || label, chr(9) ORDER BY tok_idx, kind DESC) AS listed
    FROM {{extract_mentions}}
    GROUP BY article_id
)
SELECT rated_sentences.*, CASE WHEN sentence IS NOT NULL THEN coalesce(listed, '') END AS mentions
FROM rated_sentences LEFT JOIN lists USING (sentence_id)
