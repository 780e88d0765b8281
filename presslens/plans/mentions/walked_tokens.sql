-- The kept rows of tagged_tokens with their chunks, found by walking each sentence token by token.
WITH RECURSIVE placed AS MATERIALIZED (
    SELECT text_id, sent_idx, tok_idx, token, begin_pos, end_pos, coalesce(label, 'O') AS label,
        row_number() OVER (PARTITION BY text_id, sent_idx ORDER BY tok_idx) AS place
    FROM tagged_tokens
), followers AS MATERIALIZED (
    SELECT * FROM placed WHERE label IN ('', 'O') AND regexp_matches(token, '^\p{Lu}')
), kept AS (
    SELECT * FROM placed WHERE label NOT IN ('', 'O')
    UNION ALL
    SELECT f.*
    FROM kept k JOIN followers f ON f.text_id = k.text_id AND f.sent_idx = k.sent_idx AND f.place = k.place + 1
), queued AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY text_id, sent_idx ORDER BY tok_idx) AS turn FROM kept
), walk AS (
    SELECT *, false AS extends, tok_idx AS chunk_idx, label AS chunk_label, token AS phrase FROM queued WHERE turn = 1
    UNION ALL
    SELECT q.*,
        q.begin_pos = w.end_pos + 1
            AND (q.label = w.chunk_label OR (q.label = 'O' AND w.chunk_label = 'PERSON')) AS goes_on,
        CASE WHEN goes_on THEN w.chunk_idx ELSE q.tok_idx END,
        CASE WHEN goes_on THEN w.chunk_label ELSE q.label END,
        CASE WHEN goes_on THEN w.phrase || ' ' || q.token ELSE q.token END
    FROM walk w JOIN queued q ON q.text_id = w.text_id AND q.sent_idx = w.sent_idx AND q.turn = w.turn + 1
)
SELECT * FROM walk
