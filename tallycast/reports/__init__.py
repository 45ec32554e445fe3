"""Read-only reports on predictions, data quality and model inputs."""
