"""Sources and sinks for study data: files, catalog tables and relational databases."""
