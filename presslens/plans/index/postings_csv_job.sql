SELECT entity, title_hash, published, count(*) AS copies FROM {{entity_postings}} GROUP BY ALL
