-- The tokens of all titles and of the table fragments, with their offsets.
WITH texts AS (
    SELECT article_id, -1 AS sent_idx, title AS sentence FROM articles
    UNION ALL
    SELECT * FROM fragments
), padded AS (
    SELECT article_id, sent_idx, (generate_subscripts(pieces, 1) - 1)::INT AS tok_idx, unnest(pieces) AS piece
    FROM (SELECT *, regexp_extract_all(sentence, '[ \t-\r]*(?:' || {{token_pattern}} || ')') AS pieces FROM texts)
), measured AS (
    SELECT *, regexp_replace(piece, '^[ \t-\r]+', '') AS token,
        sum(length(piece)) OVER (PARTITION BY article_id, sent_idx ORDER BY tok_idx)::INT AS end_pos
    FROM padded
)
SELECT article_id, sent_idx, tok_idx, token, (end_pos - length(token))::INT AS begin_pos, end_pos FROM measured
