"""plans of claimflow."""
