"""Column expressions shared by the builders: money and calendar."""
