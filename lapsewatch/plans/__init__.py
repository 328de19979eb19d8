"""End-to-end batch jobs that read from input paths, transform the data and write the result."""
