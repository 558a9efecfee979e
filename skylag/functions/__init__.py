"""Column expressions shared by the operators: text, flight and ratio helpers."""
