"""Column expressions shared by the operators: money, simulated time, flags and number parsing."""
