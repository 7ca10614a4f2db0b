"""Domain-independent Spark utilities: file I/O, scratch storage and skew-resistant algorithms."""
