"""Data transformations, implemented as functions that take and return DataFrames."""
