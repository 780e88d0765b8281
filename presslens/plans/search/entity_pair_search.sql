SELECT r.request_id, count(s.entity) AS with_second, count(m.copies) - count(s.entity) AS without_second,
    max(s.published) AS last_together
FROM search_requests r
LEFT JOIN {{request_matches}} m ON m.request_id = r.request_id
LEFT JOIN {{memberships}} s ON s.entity = m.second_term AND s.title_hash = m.title_hash AND s.published = m.published
WHERE r.second_term IS NOT NULL
GROUP BY r.request_id
