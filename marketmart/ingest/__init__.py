"""Build API requests from the watchlist and flatten JSON responses into string-typed rows."""
