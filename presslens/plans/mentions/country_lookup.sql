SELECT request_id, term, CASE WHEN term = '' THEN '' ELSE country END AS country
FROM search_requests LEFT JOIN {{country_dictionary}} ON alias = term
