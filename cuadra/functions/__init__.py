"""Column expressions shared by the jobs: JSON paths, text rules, money, time and HTML."""
