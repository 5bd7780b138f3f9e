"""Replay of captured requests in strict timestamp order, where each request sees the effects of all earlier ones.

A captured call cannot reference a token or id generated during the replay. Dependencies are therefore one-way,
and each stage is a set of joins against the previous stages:

1. Logouts, updates and deletions depend only on each other (`edits`).
2. Registrations depend on deletions, which make emails available again, and logins depend on both (`writes`).
3. Reads depend on all previous stages and have no side effects (`reads` and `pages`).
"""
