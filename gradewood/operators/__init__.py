"""DataFrame transformations for parsing, sampling, profiling, fitting, scoring and evaluation."""
