"""DataFrame transformations, from row validation to ranking metrics. None of them writes persistent output."""
