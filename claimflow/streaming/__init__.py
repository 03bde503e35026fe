"""streaming of claimflow."""
