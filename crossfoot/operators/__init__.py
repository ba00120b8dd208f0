"""DataFrame transformations. Reading inputs and publishing outputs is left to the caller."""
