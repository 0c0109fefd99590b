"""Synthetic test data and slow but simple reference implementations to compare the library against."""
