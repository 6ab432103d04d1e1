"""Base exception for the library."""


class Refusal(Exception):
    """Raised when an operation rejects its input. No output has been published."""
