WITH counts AS (
    SELECT title_hash, published, entity, count(*) FILTER (is_old) AS old_copies,
        count(*) FILTER (NOT is_old) AS new_copies
    FROM (
        SELECT entity, title_hash, published, true AS is_old FROM posting_archive
        UNION ALL
        SELECT *, false FROM {{delivered_postings}}
    )
    GROUP BY title_hash, published, entity
)
SELECT *, CASE WHEN old_copies = 0 THEN 'added' WHEN new_copies = 0 THEN 'removed' ELSE 'recounted' END AS change
FROM counts
WINDOW article AS (PARTITION BY title_hash, published)
QUALIFY max(old_copies) OVER article > 0 AND max(new_copies) OVER article > 0 AND old_copies <> new_copies
