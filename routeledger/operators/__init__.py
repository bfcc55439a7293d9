"""DataFrame-to-DataFrame transformations, independent of storage paths and composed by the jobs."""
