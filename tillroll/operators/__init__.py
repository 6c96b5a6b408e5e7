"""DataFrame operators: flattening, staging, reports, marts and checks."""
