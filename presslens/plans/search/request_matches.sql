-- Each request with every article that holds its term within its dates.
SELECT request_id, second_term, title_hash, published, copies
FROM search_requests
JOIN (SELECT entity, title_hash, published, day, count(*) AS copies FROM {{dated_postings}} GROUP BY ALL)
    ON entity = term
WHERE day BETWEEN coalesce(from_day, day) AND coalesce(to_day, day)
