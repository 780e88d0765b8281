-- The column published as a timestamp, or null if it is no real minute.
CASE WHEN regexp_full_match(published, '[0-9]{12}') THEN try_strptime(published, '%Y%m%d%H%M') END
