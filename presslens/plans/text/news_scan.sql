WITH split AS (
    SELECT line_id,
        regexp_full_match(line || ',', '(?:(?:"(?:[^"\\]|\\(?s:.))*"|[^",]*),)+') AS well_formed,
        regexp_extract_all(line || ',', '("(?:[^"\\]|\\(?s:.))*"|[^",]*),', 1) AS raw
    FROM feed_lines
), judged AS (
    SELECT line_id,
        CASE WHEN NOT well_formed THEN 'bad_quotes' WHEN len(raw) < 5 THEN 'too_few_fields' ELSE 'ok' END AS status,
        CASE WHEN status = 'ok' THEN list_transform(raw, lambda f:
            nullif(CASE WHEN f[1] = '"' THEN regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g') ELSE f END, ''))
        END AS fields
    FROM split
)
SELECT line_id, status, fields[1] AS title, fields[2] AS section, fields[3] AS url, fields[4] AS published,
    fields[5] AS body
FROM judged
