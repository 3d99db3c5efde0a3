"""Batch jobs that chain the operators and write their outputs to a workspace."""
