-- The archived postings whose time is a real minute.
SELECT *, {{published_time}} AS published_at, published_at::DATE AS day
FROM posting_archive
WHERE published_at IS NOT NULL
