"""Column helpers shared by operators."""
