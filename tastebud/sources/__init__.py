"""Sources and sinks: the review tables, delivered CSV files and writers."""
