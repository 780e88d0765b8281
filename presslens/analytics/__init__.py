"""Analytics on articles and the index: audits, search, trends and the entity network."""
