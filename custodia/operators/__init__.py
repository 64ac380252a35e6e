"""custodia.operators."""
