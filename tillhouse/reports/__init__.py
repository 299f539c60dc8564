"""Reports for branch managers, regional managers and operations."""
