"""DataFrame-to-DataFrame operators: cleaning, joins, ranks and profiles."""
