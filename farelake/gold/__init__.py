"""Gold-layer aggregates: hourly travels, daily card activity and cumulative card state."""
