"""DataFrame transformations that prepare, split and summarize ratings."""
