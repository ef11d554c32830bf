"""Storage layer: Parquet tables, the warehouse, reports and scratch space."""
