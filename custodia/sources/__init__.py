"""custodia.sources."""
