SELECT alias, d.country, claimants, count(*) FILTER (suffix = '') AS exact_hits,
    count(*) FILTER (suffix <> '') AS suffix_hits, count(DISTINCT article_id) AS articles
FROM {{country_dictionary}} d
JOIN (SELECT alias, count(DISTINCT country)::INT AS claimants FROM {{alias_claims}} GROUP BY alias) USING (alias)
LEFT JOIN {{country_mentions}} ON alias = left(lower(text), length(lower(text)) - length(suffix))
GROUP BY alias, d.country, claimants
