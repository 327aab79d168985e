"""DataFrame operators: schema shaping, row filters, joins, numbering, ranking."""
