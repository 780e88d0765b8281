-- The chunks of tagged_tokens that carry an entity label.
SELECT * FROM {{walked_chunks}} WHERE label NOT IN ('', 'O')
