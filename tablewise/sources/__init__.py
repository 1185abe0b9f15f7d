"""Sources and sinks: files, workbooks, JSON APIs, databases and catalog tables."""
