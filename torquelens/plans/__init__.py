"""Table-level jobs: read the tables under a base folder, compose operators, write results."""
