"""Output sinks: file-based tables, database tables and export files."""
