"""DataFrame operators over star tables."""
