"""DataFrame transformations that build the curated tables, indicators and analyses."""
