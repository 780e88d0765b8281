SELECT entity, CASE WHEN {{published_time}} IS NULL THEN 'unknown' ELSE published[:8] END AS day,
    count(*) AS postings, string_agg(title_hash::VARCHAR, ',' ORDER BY title_hash) AS title_hashes
FROM posting_archive
GROUP BY ALL
