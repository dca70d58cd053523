"""DataFrame transformations and the load pipelines built from them."""
