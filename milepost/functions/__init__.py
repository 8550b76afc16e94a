"""Column expressions and row predicates shared by all jobs."""
