"""sources of claimflow."""
