"""Storage-agnostic transformations of DataFrames and panels."""
