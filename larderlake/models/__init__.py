"""Predictive models, each trained on data before a cutoff and evaluated on the period after it."""
