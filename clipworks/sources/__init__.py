"""Data source readers. All use explicit schemas rather than schema inference."""
