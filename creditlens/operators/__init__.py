"""DataFrame -> DataFrame building blocks of the scoring workflow."""
