"""Detection of behavioural patterns that indicate fraud."""
