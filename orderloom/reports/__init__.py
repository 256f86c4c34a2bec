"""Business reports over enriched orders."""
