"""Readers and writers for the firm's tables, updatable tables, report files and the warehouse."""
