"""DataFrame-to-DataFrame transforms, independent of the storage layer."""
