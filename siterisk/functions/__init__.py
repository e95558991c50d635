"""Column expressions shared by the operators: cleaning, parsing and header names."""
