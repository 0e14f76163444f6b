"""DataFrame-to-DataFrame operators: transforms, CDC, SCD, joins, gold, checks."""
