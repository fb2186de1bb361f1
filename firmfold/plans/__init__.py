"""End-to-end jobs that chain operators and commit their results to an output folder."""
