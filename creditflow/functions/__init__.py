"""Column expressions shared by the operators (validation rules, rounding)."""
