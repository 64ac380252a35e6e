"""custodia.streaming."""
