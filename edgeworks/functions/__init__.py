"""Column expressions shared by the jobs: Java text rules, event times and record text."""
