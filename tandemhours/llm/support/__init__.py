"""Shared utilities for corpus operators: vectorized execution, hashing and word tokenization."""
