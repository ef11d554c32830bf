"""Column functions for parsing dirty text. All are native Spark expressions, and none raises on invalid input."""
