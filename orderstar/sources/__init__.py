"""Reading and writing the warehouse's inputs: landed tables, snapshots and
raw CSV extracts."""
