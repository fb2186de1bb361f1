"""DataFrame transformations for validation, refilling, consolidation, reshaping and profiling."""
