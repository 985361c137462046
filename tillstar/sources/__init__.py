"""Sources and sinks: the landed feed, the landing folder, the warehouse
tables, CSV and JSON-lines files and relational databases."""
