"""DataFrame-in, DataFrame-out operators of the training and evaluation workflow."""
