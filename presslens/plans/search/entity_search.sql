SELECT request_id, coalesce(sum(copies), 0)::BIGINT AS postings, count(copies) AS articles,
    coalesce(array_to_string(list(published || ':' || title_hash ORDER BY published DESC, title_hash)[:10], ','), '')
        AS newest
FROM search_requests LEFT JOIN {{request_matches}} USING (request_id)
GROUP BY request_id
