-- The fragments of the table bodies, up to the last one that isn't empty.
SELECT article_id, sent_idx, sentence
FROM (
    SELECT article_id, body = '' AS is_empty, (generate_subscripts(pieces, 1) - 1)::INT AS sent_idx,
        unnest(pieces) AS sentence
    FROM (SELECT *, regexp_split_to_array(body, '[.?!:\n]') AS pieces FROM bodies)
)
QUALIFY is_empty OR sent_idx <= max(sent_idx) FILTER (sentence <> '') OVER (PARTITION BY article_id)
