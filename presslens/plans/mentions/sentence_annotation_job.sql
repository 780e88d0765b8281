WITH pages AS (
    SELECT article_id AS page_id, body AS html FROM articles
), bodies AS (
    SELECT page_id AS article_id, text AS body FROM {{markup_strip}}
), fragments AS MATERIALIZED {{body_fragments}}, tagged_tokens AS (
    SELECT article_id AS text_id, * FROM {{text_tokens}} LEFT JOIN {{lexicon_labels}} USING (token)
), lists AS MATERIALIZED (
    SELECT article_id, sent_idx, string_agg(text || '&&' || label, chr(9) ORDER BY tok_idx, kind DESC) AS listed
    FROM {{walked_mentions}}
    GROUP BY article_id, sent_idx
)
SELECT f.article_id, f.sent_idx,
    coalesce(array_to_string(regexp_extract_all(sentence, {{token_pattern}}), ' '), '') AS words,
    coalesce(own.listed, '') AS mentions, coalesce(title.listed, '') AS title_mentions
FROM fragments f
LEFT JOIN lists own ON own.article_id = f.article_id AND own.sent_idx = f.sent_idx
LEFT JOIN lists title ON title.article_id = f.article_id AND title.sent_idx = -1
