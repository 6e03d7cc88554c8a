"""Load jobs, data checks and reports built from the operators."""
