"""Training, model selection, storage, scoring and evaluation for the price-direction classifier."""
