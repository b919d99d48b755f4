"""Jobs: loads, scenarios and the named queries, each composed from the operators."""
