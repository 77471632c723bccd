"""DataFrame operators: row transforms, crossed keys, group features, Beta encoding, metrics."""
