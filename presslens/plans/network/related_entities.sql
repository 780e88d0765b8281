WITH edges AS (
    SELECT unnest([entity_a, entity_b]) AS entity, unnest([entity_b, entity_a]) AS related, shared,
        shared / (articles_a + articles_b - shared) AS similarity
    FROM {{entity_cooccurrence}}
    WHERE NOT contains(entity_a, entity_b) AND NOT contains(entity_b, entity_a)
)
SELECT entity, row_number() OVER (PARTITION BY entity ORDER BY similarity DESC, related)::INT AS rank, related, shared,
    similarity
FROM edges
QUALIFY rank <= 10
