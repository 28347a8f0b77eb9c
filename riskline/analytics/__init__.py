"""Read-only analyses for monitoring, auditing, investigating and tuning the rules."""
