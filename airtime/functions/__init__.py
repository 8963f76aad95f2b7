"""Column expressions shared by the operators: measures, calendar fields,
keys and display formats.  All are built-in Spark expressions, so they stay
inside whole-stage code generation."""
