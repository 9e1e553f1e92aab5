"""Operators that prepare text corpora for training: copies, packing, filters, archives."""
