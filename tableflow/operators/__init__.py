"""DataFrame -> DataFrame building blocks that keep work distributed: ordering, ranking, sampling, joins and layout."""
