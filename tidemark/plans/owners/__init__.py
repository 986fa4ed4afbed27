"""Subnet owner analytics: holdings, selling activity and linked wallets."""
