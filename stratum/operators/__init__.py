"""DataFrame operators: statistics, histograms, keys, graph patterns, clustering, sketches."""
