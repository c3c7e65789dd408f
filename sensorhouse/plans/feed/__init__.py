"""Pre-load feed jobs: generation, file layout, validation and repair."""
