"""Data transformations, grouped by domain.

Every operator takes and returns DataFrames (plus settings with defaults);
none collects rows to the driver, and none sorts unless order is part of
its result.
"""
