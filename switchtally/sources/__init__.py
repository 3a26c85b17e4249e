"""Readers and writers for data outside the warehouse: logs, exports, topics and extracts."""
