"""DataFrame -> DataFrame operators: cleaning, rollups, account features, encoding, metrics."""
