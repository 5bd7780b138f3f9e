"""Audits and investigations over accounts, grants, sessions and the login log."""
