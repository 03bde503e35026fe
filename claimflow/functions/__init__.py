"""functions of claimflow."""
