"""Detection and prediction of incident storms: bursts of tickets that share the same close note."""
