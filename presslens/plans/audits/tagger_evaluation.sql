WITH relabelled AS (
    SELECT * FROM (SELECT * EXCLUDE (label) FROM tagged_tokens) LEFT JOIN {{lexicon_labels}} USING (token)
), found AS (
    WITH tagged_tokens AS (SELECT * FROM relabelled)
    SELECT * FROM {{walked_names}}
)
SELECT label, count(t.text) AS true_names, count(f.text) AS found_names, count(t.text || f.text) AS correct,
    correct / nullif(found_names, 0) AS name_precision, correct / nullif(true_names, 0) AS name_recall,
    2 * correct / (true_names + found_names) AS f1
FROM {{walked_names}} t FULL JOIN found f USING (text_id, sent_idx, tok_idx, last_idx, label)
GROUP BY label
