"""Sources and sinks: files, tables, SQL databases and the postcode web service."""
