"""Reports on where riders board and how they move between places."""
