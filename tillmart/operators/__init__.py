"""Domain-independent DataFrame transformations that tolerate heavily skewed keys."""
