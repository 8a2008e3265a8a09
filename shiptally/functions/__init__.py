"""Column expressions shared by every job: null tokens, number rules, header cleaning
and report naming. All of them are built-in Spark expressions, so they stay inside
whole-stage code generation."""
