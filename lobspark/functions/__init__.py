"""Column expressions: stock codes, session times and the order-book factors."""
