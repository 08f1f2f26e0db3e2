"""Transformations that build the star schema and its marts from cleaned DataFrames."""
