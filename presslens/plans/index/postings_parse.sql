WITH matched AS (
    SELECT line_id, record_idx,
        unnest(regexp_extract(record, '(?s)^(.+)&&(-?[0-9]+)&&([0-9]{12})$', ['rest', 'number', 'digits']))
    FROM {{postings_flatten}}
), fields AS (
    SELECT line_id, record_idx, try_cast(number AS INT) IS NOT NULL AS valid, CASE WHEN valid THEN rest END AS entity,
        try_cast(number AS INT) AS title_hash, CASE WHEN valid THEN digits END AS published
    FROM matched
)
SELECT *, {{published_time}} AS published_at FROM fields
