"""Writers for tables, manifests and media files, and their versioned output directories."""
