"""Storage layer: the Parquet warehouse, SQL catalog, database sink and scratch space."""
