"""Data sources and sinks: table directories, landing zones, the warehouse and databases."""
