-- The one label of each token that the lexicon knows as an entity.
SELECT token, min(label) AS label FROM entity_lexicon WHERE label NOT IN ('', 'O') AND token IS NOT NULL GROUP BY token
