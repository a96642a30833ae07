"""DataFrame operators for keyed logs: tables, routing, joins, windows."""
