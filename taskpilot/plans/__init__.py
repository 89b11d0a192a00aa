"""Whole jobs and the named queries that compose the operators."""
