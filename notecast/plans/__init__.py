"""Batch jobs that compose operators to maintain tables and exports."""
