WITH mentions AS MATERIALIZED {{extract_mentions}}
SELECT * FROM {{mention_variants}}
