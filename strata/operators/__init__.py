"""Generic DataFrame operators: rules, dedup, joins, checks and the credential scan."""
