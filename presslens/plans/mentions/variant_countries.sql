-- The country hits of the body rows in the table variants.
WITH tried AS (
    SELECT *, lower(text) AS word, unnest(['', 'e', 'er', 'en', 'es', 's', 'ern', 'nen']) AS suffix
    FROM variants
    WHERE sent_idx >= 0
)
SELECT article_id, sent_idx, tok_idx, variant, suffix, text, country
FROM tried JOIN {{country_dictionary}} ON alias = left(word, length(word) - length(suffix))
WHERE ends_with(word, suffix)
QUALIFY suffix = '' OR min(suffix) OVER (PARTITION BY article_id, sent_idx, tok_idx, kind, variant) <> ''
