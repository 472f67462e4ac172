"""Models trained on the archive or the alert table."""
