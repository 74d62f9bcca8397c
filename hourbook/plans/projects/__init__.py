"""Project lifecycle jobs: targets, plans, progress and planning documents."""
