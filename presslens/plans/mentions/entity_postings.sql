WITH variants AS MATERIALIZED {{genitive_variants}}, emitters AS {{sentence_split}}
SELECT article_id, sent_idx, origin, entity, title_hash, published
FROM {{emitted_postings}} JOIN {{title_hash}} USING (article_id) JOIN articles USING (article_id)
