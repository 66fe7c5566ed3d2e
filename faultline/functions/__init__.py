"""Column expressions: JSON checks and lenient casts, place rules, fingerprints,
time conversions and strict date parsing.  All are built-in Spark expressions,
so they run inside whole-stage code generation."""
