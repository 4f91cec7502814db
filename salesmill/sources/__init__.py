"""Data sources and sinks: delivered files, input tables, the data lake and databases."""
