"""Jobs that load landed files into typed tables, and export tables as files."""
