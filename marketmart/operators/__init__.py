"""Domain-independent DataFrame operators that tolerate skewed keys."""
