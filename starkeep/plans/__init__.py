"""Jobs that modify a warehouse: refreshes, quality runs, branch operations and maintenance.

Each job takes a warehouse, a repo and a branch. If no repo is given, it targets the curated zone.
"""
