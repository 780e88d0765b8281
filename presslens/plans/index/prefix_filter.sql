SELECT entity, title_hash, published FROM posting_archive WHERE starts_with(entity, 'Or')
