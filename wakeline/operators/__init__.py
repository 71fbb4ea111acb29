"""DataFrame transformations for the parser, router and gold jobs, and their underlying skew-safe utilities."""
