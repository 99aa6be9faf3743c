"""Table storage: paths, versions, zones, branches, the catalog and scratch space."""
