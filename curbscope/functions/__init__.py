"""Column expressions shared by the operators: value parsing, names, scores."""
