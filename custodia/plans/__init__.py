"""custodia.plans."""
