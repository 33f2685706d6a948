"""Column expressions: part keys, order classes, cutoffs, clean-up and rounding rules."""
