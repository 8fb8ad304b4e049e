"""DataFrame-to-DataFrame operators of the shelf-price workload."""
