"""Reading study tables and reader logs, and writing results."""
