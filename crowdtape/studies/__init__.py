"""Research analyses, each computed for all symbols or baskets in a single query plan."""
