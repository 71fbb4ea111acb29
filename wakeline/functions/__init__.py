"""Column expressions for sentence parsing, bit fields, identifiers, time and geometry."""
