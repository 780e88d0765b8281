SELECT entity, count(DISTINCT article_id) AS articles,
    count(*) FILTER (origin = 'title') AS title_postings,
    count(*) FILTER (origin = 'body') AS body_postings,
    count(*) FILTER (origin = 'country') AS country_postings,
    count(*) FILTER (origin <> 'title' OR sent_idx = 0) AS corrected,
    count(*) / corrected AS inflation
FROM {{entity_postings}}
GROUP BY entity
