-- The country of each alias.
SELECT alias, arg_max(country, ordinal) AS country FROM {{alias_claims}} GROUP BY alias
