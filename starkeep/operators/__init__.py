"""Domain-agnostic DataFrame operators: union, deduplication, merge and skew-aware joins."""
