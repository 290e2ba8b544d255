"""Relational building blocks of the jobs: home locations, cohort signals, demographics and fact extracts."""
