"""Column expressions: line splitting, hosts and sites, term matching, request parsing."""
