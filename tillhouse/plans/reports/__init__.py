"""Business reports built on the models."""
