"""Models that estimate demand, restocking, lead times and likely causes from historical data."""
