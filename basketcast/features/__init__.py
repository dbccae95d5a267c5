"""Features at the household and household-commodity levels."""
