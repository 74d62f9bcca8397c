"""Jobs for actual and planned hours.

The timesheet is by far the largest table. Jobs pre-aggregate it by consultant or deliverable before
joining, which also mitigates skew by reducing hot keys to a few rows before the first shuffle.
"""
