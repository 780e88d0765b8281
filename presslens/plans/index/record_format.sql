SELECT entity || '&&' || title_hash || '&&' || coalesce(published, 'null') AS line FROM posting_archive
