"""DataFrame-to-DataFrame transformations, independent of storage paths. The plans package composes them into jobs."""
