"""DataFrame-to-DataFrame operators: staging, joins, the star schema, checks and analyses."""
