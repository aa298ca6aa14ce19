"""Column expressions for text, time and sums that are independent of session configuration."""
