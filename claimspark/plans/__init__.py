"""Plans: compositions of operators that run a whole business step over a batch."""
