"""DataFrame operators: cleaning, skew-safe joins, title matching, event rollups, ids,
factorization, sketches and exports."""
