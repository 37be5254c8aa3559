"""Writers of matrix and count text."""
