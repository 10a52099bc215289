"""DataFrame transformations for analyzing quotes, prices, watchlists and feed health."""
