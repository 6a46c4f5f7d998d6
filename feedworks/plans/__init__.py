"""Batch jobs that combine operators with persisted tables and are safe to rerun after an interruption."""
