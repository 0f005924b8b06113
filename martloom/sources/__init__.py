"""Feed readers and the storage of published warehouse and mart states."""
