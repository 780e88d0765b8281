WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        nullif(regexp_extract(lower(source), '^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)', 1), '')
            AS domain,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), repeated_windows AS (
    SELECT doc_id, entry.start
    FROM (
        SELECT doc_id, unnest(list_transform(range(1, len(words) - 3), lambda i: {'start': i, 'five': words[i:i + 4]}))
            AS entry
        FROM split
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, entry.five) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS covered
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place FROM repeated_windows) GROUP BY doc_id
), counts AS (
    SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
        len(lines) AS n_lines, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed, domain
    FROM split LEFT JOIN repeats USING (doc_id)
), rates AS (
    SELECT domain, rule, count(*) AS docs, count(*) FILTER (broken) AS failed
    FROM (
        SELECT domain, unnest(['short', 'repetitive', 'symbols', 'dup_lines', 'any']) AS rule, unnest([
            n_words < 10, 100 * n_repeat_words > 20 * n_words, 100 * n_symbols > 10 * n_words,
            100 * n_dup_lines > 30 * n_lines,
            base_failed OR 100 * n_symbols > 10 * n_words OR 100 * n_dup_lines > 30 * n_lines
        ]) AS broken
        FROM counts WHERE domain IS NOT NULL
    )
    GROUP BY ALL
), priors AS (
    SELECT rule, avg(failed / docs) AS typical, avg(1 / docs) AS chance,
        (var_pop(failed / docs) / nullif(typical * (1 - typical), 0) - chance) / nullif(1 - chance, 0) AS due_to_hosts,
        greatest(1 / greatest(due_to_hosts, 1 / 1001) - 1, 2) AS strength
    FROM rates GROUP BY rule
), verdicts AS (
    SELECT domain, rule AS host_rule, (failed + strength * typical) / (docs + strength) AS host_rate,
        round(coalesce((host_rate - typical) / nullif(1 - typical, 0), 0), 9) AS excess, excess <= 0.5 AS host_ok
    FROM rates JOIN priors USING (rule)
    QUALIFY row_number() OVER (PARTITION BY domain ORDER BY excess DESC, rule DESC) = 1
)
SELECT counts.* EXCLUDE (domain), NOT base_failed AND coalesce(host_ok, true) AS kept, domain, host_ok, host_rule, host_rate
FROM counts LEFT JOIN verdicts USING (domain)
