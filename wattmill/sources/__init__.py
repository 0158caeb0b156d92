"""I/O for input tables, CSV files, persisted tables, run metadata and temporary storage."""
