"""End-to-end jobs. Each takes input DataFrames and publishes one new version to an output folder."""
