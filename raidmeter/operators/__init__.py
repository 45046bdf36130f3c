"""DataFrame transformations, from reusable operators to the analyses built on them."""
