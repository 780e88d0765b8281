WITH tried AS (
    SELECT *, lower(token) AS word, generate_subscripts(endings, 1) AS attempt, unnest(endings) AS ending
    FROM (
        SELECT *, ['', 'e', 'er', 'en', 'es', 's', 'ern', 'nen', 'n', 'em'] AS endings
        FROM {{token_table}} ANTI JOIN {{country_mentions}} USING (article_id, sent_idx, tok_idx)
        WHERE sent_idx >= 0
    )
), missed AS (
    SELECT article_id, token, ending, country
    FROM tried JOIN {{country_dictionary}} ON alias = left(word, length(word) - length(ending))
    WHERE ends_with(word, ending)
    QUALIFY attempt = min(attempt) OVER (PARTITION BY token)
)
SELECT token, ending, country, count(*) AS occurrences, count(DISTINCT article_id) AS articles FROM missed GROUP BY ALL
