"""Approximate nearest neighbour search by inner product, on a graph built with NN-descent."""
