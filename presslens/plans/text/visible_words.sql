-- The tokens of the column html without its markup.
regexp_extract_all(
    html.regexp_replace(
            '(?is)<!--.*?-->'
            || '|<script(?:[ \t-\r/][^>]*)?>.*?</script[ \t-\r]*>'
            || '|<style(?:[ \t-\r/][^>]*)?>.*?</style[ \t-\r]*>'
            || '|<(?-i:[A-Za-z/!?])[^>]*>', ' ', 'g')
        .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').replace('&apos;', '''')
        .replace('&amp;', '&'),
    {{token_pattern}})
