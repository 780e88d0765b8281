WITH variants AS {{genitive_variants}}
SELECT * FROM {{variant_countries}}
