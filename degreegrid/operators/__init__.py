"""Graph operators: degree profile, hubs, grids, two-hop plans, reachability, task skew."""
