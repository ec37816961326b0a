"""DataFrame-to-DataFrame operators: cleaning, bridging, joins and analytics."""
