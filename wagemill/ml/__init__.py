"""Fitted feature transformers, boosted trees, and the salary model that combines them."""
