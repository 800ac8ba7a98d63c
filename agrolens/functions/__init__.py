"""Column-level helpers: text normalisation, date handling and numeric rules, all built-in expressions."""
