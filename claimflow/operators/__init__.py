"""operators of claimflow."""
