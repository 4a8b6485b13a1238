"""Column expressions and vocabularies shared by the operators."""
