"""Staffing jobs: workload, manager capacity, team composition and seat assignment."""
