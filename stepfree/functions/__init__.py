"""Column expressions: number, day and text rules applied to raw values."""
