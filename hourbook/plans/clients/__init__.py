"""Jobs for client profiles, client value and survey feedback."""
