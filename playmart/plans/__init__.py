"""Load plans: the jobs that read source data and write tables."""
