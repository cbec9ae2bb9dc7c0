"""DataFrame -> DataFrame operators: validation, dedup, joins, ranking, search."""
