"""``DataFrame -> DataFrame`` operators, one per metric, report or derived table.

Inputs are the typed tables (users, sessions, events, orders) as the load jobs produce them; each
operator documents any stricter expectation, such as one row per key.
"""
