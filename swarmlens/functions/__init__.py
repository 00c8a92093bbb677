"""Column expressions: event rules, labels, time conversion, grid bins and polygon tests."""
