"""Spark jobs for a professional-services firm's workforce, project, timesheet and finance data.

``hourbook.jobs`` lists every job. ``operators`` and ``functions`` contain the reusable
transformations and column expressions, and ``sources`` reads and writes the tables.
"""
