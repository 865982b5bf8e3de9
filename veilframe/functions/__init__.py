"""Column expressions that mask or generalise a single value. All of them propagate nulls."""
