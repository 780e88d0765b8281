-- The valid records of posting_lines.
SELECT entity, title_hash, published FROM {{postings_parse}} WHERE valid
