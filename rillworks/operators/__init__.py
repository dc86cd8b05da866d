"""DataFrame-to-DataFrame transformations, independent of sources, sinks and checkpoints."""
