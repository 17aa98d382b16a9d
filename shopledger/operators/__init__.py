"""DataFrame operators: cleaning, pairing, snapshots and quality checks."""
