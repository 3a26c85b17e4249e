"""A Spark warehouse for subscriber traffic reported by telecom switches.

Reports arrive as switch log files or JSON messages. They are staged, parsed, deduplicated,
aggregated into sessions and joined to customer data. See the README for the package layout.
"""

__version__ = "0.1.0"
