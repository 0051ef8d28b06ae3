"""DataFrame operators: preparation, indexing, ranking and profiling."""
