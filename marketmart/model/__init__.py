"""DataFrame transformations that build the star schema from raw staging data."""
