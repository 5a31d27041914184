"""Column expressions and array helpers used by the operators."""
