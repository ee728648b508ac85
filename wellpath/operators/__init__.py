"""DataFrame-to-DataFrame operators of the wellness workload."""
