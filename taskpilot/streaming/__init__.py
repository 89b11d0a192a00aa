"""Incremental upkeep of rollups and the task master from streams of rating rows."""
