"""Text preparation for language-model training: filtering, near-deduplication, mixing, tokenising and sharding.

All operators follow these conventions, in addition to those in their own docstrings:

- Text is never truncated, regardless of length. Null text is treated as an empty string.
- Duplicate rows are processed once per occurrence, and empty input produces empty output.
- Extra input columns do not affect an operator. If passed through, they are replaced by result columns of the same name.
"""
