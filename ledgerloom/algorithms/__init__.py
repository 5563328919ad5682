"""Domain-independent distributed algorithms that produce exact results under data skew."""
