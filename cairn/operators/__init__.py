"""Composable DataFrame operators. Each takes and returns DataFrames, with column
names as parameters where the operator is generic."""
