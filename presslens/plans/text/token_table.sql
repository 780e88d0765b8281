WITH fragments AS {{sentence_split}}
SELECT * FROM {{text_tokens}}
