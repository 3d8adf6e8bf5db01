"""Data I/O: schema definitions, input tables, versioned tables and CSV import/export."""
