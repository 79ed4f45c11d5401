"""Ready-made queries: each takes a session and a landing folder, and applies the default rules.

Queries that write put their output in the session's scratch space. To choose the folder, the rules
or strict mode, call the job in :mod:`callcycle.plans` that the query calls.
"""
