"""Jobs of the review lake: Silver cleaning, Gold curation and features, feed
merging and the reports built on them."""
