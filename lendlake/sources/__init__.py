"""Data sources and sinks: table directories, CSV files, run directories and the catalog."""
