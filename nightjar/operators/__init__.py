"""DataFrame -> DataFrame operators: rules, scores, joins, aggregates and windows."""
