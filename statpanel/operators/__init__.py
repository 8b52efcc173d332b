"""Generic DataFrame operators with column names as parameters."""
