"""Column expressions and their underlying per-batch kernels."""
