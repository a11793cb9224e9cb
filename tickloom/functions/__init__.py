"""Column expressions: time arithmetic, JSON access, price statistics and message formats."""
