"""Graph analysis of transfers between accounts: connectivity and flow of funds."""
