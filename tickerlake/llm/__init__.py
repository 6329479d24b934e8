"""Operators that turn a crawl into training data: extract, archive, filter, deduplicate, search, mix and pack."""
