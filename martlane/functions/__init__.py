"""Column expressions shared by the jobs: time, JSON values, numbers, tokens."""
