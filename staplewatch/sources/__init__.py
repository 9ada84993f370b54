"""I/O for reading feeds and tables and publishing results."""
