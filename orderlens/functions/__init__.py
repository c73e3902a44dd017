"""Column expressions: text normalisation, strict parsing, exact money and calendar fields."""
