WITH bodies AS {{body_clean}}
SELECT * FROM {{body_fragments}}
