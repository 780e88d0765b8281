-- Every alias that a gazetteer line gives.
WITH named AS (
    SELECT ordinal, country.regexp_replace('(?s)\(.*\)', '').regexp_replace('[- ]', '', 'g') AS country,
        coalesce(forms, '').lower().replace(',', '').regexp_split_to_array('[ /-]') AS words
    FROM gazetteer
)
SELECT ordinal, country,
    unnest(list_append(list_filter(words, lambda w: w NOT IN ('der', 'die', '')), lower(country))) AS alias
FROM named
WHERE country <> ''
