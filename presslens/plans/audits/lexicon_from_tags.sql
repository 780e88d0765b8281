SELECT token, label, count(*) AS votes, sum(count(*)) OVER (PARTITION BY token)::BIGINT AS occurrences
FROM tagged_tokens
GROUP BY token, label
QUALIFY label NOT IN ('', 'O') AND votes >= 2 AND 2 * votes > occurrences
