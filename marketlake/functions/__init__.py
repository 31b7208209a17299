"""Column expressions shared by the operators. None of them depends on session settings."""
