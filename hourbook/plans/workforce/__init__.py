"""Staff records, title histories, career progression and headcount planning."""
