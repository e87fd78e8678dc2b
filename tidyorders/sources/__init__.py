"""Table readers, the raw landing layer, workspaces for stages, and CSV export."""
