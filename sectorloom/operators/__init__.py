"""DataFrame transformations that are independent of input paths and chain with ``transform``."""
