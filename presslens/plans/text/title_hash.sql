WITH encoded AS (
    SELECT article_id, flatten(list_transform(regexp_extract_all(coalesce(title, ''), '(?s).'), lambda c:
        CASE WHEN unicode(c) < 65536 THEN [unicode(c)::BIGINT]
        ELSE [55296 + (unicode(c) - 65536) // 1024, 56320 + (unicode(c) - 65536) % 1024] END)) AS units
    FROM articles
), folded AS (
    SELECT article_id, list_reduce(units, lambda h, unit: (31 * h + unit) % 4294967296, 0::BIGINT) AS h FROM encoded
)
SELECT article_id, (CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END)::INT AS title_hash FROM folded
