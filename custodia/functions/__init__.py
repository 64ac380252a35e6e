"""custodia.functions."""
