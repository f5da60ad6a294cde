"""Read input tables and raw text files, and write results."""
