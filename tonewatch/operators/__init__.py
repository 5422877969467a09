"""DataFrame transformations that are independent of where the data is stored."""
