"""Batch jobs that load and maintain a warehouse. Each is safe to rerun after an interruption."""
