"""End-to-end jobs. Each takes a session and a source folder and returns a DataFrame."""
