"""DataFrame transforms of the attribution: standardize, redistribute, report, spend."""
