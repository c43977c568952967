"""DataFrame transformations shared across jobs. All are robust to data skew from hot keys."""
