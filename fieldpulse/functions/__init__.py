"""Column expressions: payload fields, Java numbers, device times and windows."""
