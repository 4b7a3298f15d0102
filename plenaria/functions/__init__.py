"""Column expressions for Portuguese council transcripts and event fields."""
