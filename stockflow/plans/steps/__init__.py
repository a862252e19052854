"""Individual steps of the main jobs, each of which can run independently on the landed tables.

Use them for debugging: when a result looks wrong, run its steps in order to see where rows are lost.
"""
