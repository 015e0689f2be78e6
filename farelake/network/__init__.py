"""Reports on routes, vehicles and revenue."""
