"""Wallet payments, savings, terminals, merchants and the sales force."""
